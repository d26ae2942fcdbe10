"""Removes lines repeated across documents, using a compact index lookup instead of a join on lines."""

import math
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    lit,
    octet_length,
    pmod,
    replace,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from playweave.kernels.arrays import as_list_array, as_numpy
from playweave.llm.columns import coalesce_to_empty, make_temp_column_names
from playweave.llm.kernels.lines import (
    SHARD_ARRAY_DTYPES,
    LineShard,
    compute_line_keys,
    remove_lines,
)
from playweave.llm.kernels.text import steps
from playweave.operators.joins import skew_join
from playweave.session import Threshold
from playweave.sources import files
from playweave.sources.scratch import kept_until, materialize
from playweave.sources.storable import Persistable, write_tables

LINES_PER_SHARD = Threshold("spark.playweave.corpus.linesPerShard", 2**18)
PROBES_PER_TASK = Threshold("spark.playweave.corpus.probesPerTask", 2**21)
MAX_INDEX_BYTES = Threshold("spark.playweave.corpus.lineIndexBytes", 64 * 2**20)
MIN_CHARS, MIN_DOCUMENTS = 20, 3
BYTES_PER_BATCH = 2**22
SHARD_SCHEMA = ", ".join(
    ["shard bigint", *(f"{name} binary" for name in SHARD_ARRAY_DTYPES)]
)


def drop_repeated_lines(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Build a :class:`LineIndex` over the corpus and use it to remove frequently repeated lines."""
    return LineIndex.build(docs, min_chars).drop_common(docs, min_documents)


@dataclass(frozen=True)
class LineIndex(Persistable):
    """Maps each line to its document frequency and its keeper, the largest ``doc_id`` containing it.

    Texts are split on line feeds. Lines are compared by a 128-bit hash after trimming ASCII
    whitespace and lowercasing A-Z; those left with fewer than ``min_chars`` code points are ignored.
    Each row of ``shards`` is a minimal perfect hash table over a bounded subset of the distinct
    hashes, storing their fingerprints, counts and keepers: about 20 bytes per line, regardless of
    its length. Lines found in only one document are not stored; the fingerprint check rejects them.
    """

    shards: DataFrame
    shard_count: int
    min_chars: int

    @classmethod
    def build(cls, docs: DataFrame, min_chars: int = MIN_CHARS) -> Self:
        """Index the full text of ``docs``. Each row counts as a document, and null ids sort first."""
        keys = docs.select(
            _non_null_doc_id(), inline(_extract_line_keys(min_chars, once_each=True))
        )
        line_counts = keys.groupBy("high", "low").agg(
            count("*").alias("documents"), F.max("holder").alias("keeper")
        )

        def build_shard(lines: pa.Table) -> pa.Table:
            shard = LineShard.build(*map(as_numpy, lines.drop_columns("shard").columns))
            return pa.Table.from_pylist(
                [{"shard": lines["shard"][0].as_py(), **shard.packed()}]
            )

        with ExitStack() as stack:
            with kept_until(stack):
                repeated_lines = materialize(line_counts.filter("documents > 1"))
            shard_count = (
                math.ceil(
                    repeated_lines.count() / LINES_PER_SHARD.of(docs.sparkSession)
                )
                or 1
            )
            by_shard = repeated_lines.withColumn(
                "shard", pmod("high", lit(shard_count))
            ).groupBy("shard")
            return cls(
                materialize(by_shard.applyInArrow(build_shard, SHARD_SCHEMA)),
                shard_count,
                min_chars,
            )

    def write(self, spark: SparkSession, folder: str) -> None:
        write_tables(spark, folder, shards=self.shards)
        layout = {"shard_count": self.shard_count, "min_chars": self.min_chars}
        files.write_json(spark, f"{folder}/layout.json", layout)

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Self:
        layout = files.read_json(spark, f"{folder}/layout.json")
        return cls(spark.read.parquet(f"{folder}/shards"), **layout)

    def drop_common(
        self, docs: DataFrame, min_documents: int = MIN_DOCUMENTS
    ) -> DataFrame:
        """Remove lines found in at least ``min_documents`` documents from all but their keeper.

        Updates ``text`` and adds or overwrites ``n_lines`` and ``n_dropped``. All rows and other
        columns are preserved, and empty input gives empty output. A null or empty text counts as
        one line and is unchanged. Every row with the keeper's id keeps all occurrences of the line.

        If the index's measured size is small enough, it is broadcast to avoid shuffling documents.
        Otherwise, line hashes are shuffled to their shards, which return only the line numbers to drop.
        """
        if min_documents < 2:
            raise ValueError("a line is repeated only from two documents on")
        index_bytes = zeroifnull(F.sum(sum(map(octet_length, SHARD_ARRAY_DTYPES))))
        (duplicates_col,) = make_temp_column_names(docs, "surplus")
        if self.shards.agg(index_bytes).first()[0] <= MAX_INDEX_BYTES.of(
            docs.sparkSession
        ):
            flagged = docs.withColumn(
                duplicates_col, self._probe_in_place(min_documents)
            )
        else:
            keyed_docs = docs.select(_row_key().alias("row"), struct("*").alias("doc"))
            joined = skew_join(
                keyed_docs, self._probe_at_shards(docs, min_documents), "row"
            )
            flagged = joined.select("doc.*", col("numbers").alias(duplicates_col))
        newline_count = octet_length("text") - octet_length(replace("text", lit("\n")))
        output_columns = {
            "n_lines": zeroifnull(newline_count).cast("long") + 1,
            "n_dropped": zeroifnull(array_size(duplicates_col)).cast("long"),
            "text": _remove_lines(col(duplicates_col)),
        }
        return flagged.withColumns(output_columns).drop(duplicates_col)

    def _probe_in_place(self, min_documents: int) -> Column:
        packed_shards = {
            shard.pop("shard"): shard for shard in self.shards.toArrow().to_pylist()
        }
        broadcast_shards = self.shards.sparkSession.sparkContext.broadcast(
            packed_shards
        )
        shard_count = self.shard_count
        min_chars = self.min_chars

        @arrow_udf("array<int>")
        def find_duplicate_lines(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            shards = {
                shard_id: LineShard(**arrays)
                for shard_id, arrays in broadcast_shards.value.items()
            }
            for doc_ids, texts in batches:
                for row_slice in steps(texts, BYTES_PER_BATCH):
                    keys = compute_line_keys(texts[row_slice].to_pylist(), min_chars)
                    probes = np.stack(
                        [keys.high, keys.low, as_numpy(doc_ids[row_slice])[keys.rows]]
                    )
                    shard_ids = keys.high % shard_count
                    drop_mask = np.zeros(len(keys.rows), bool)
                    for shard_id, shard in shards.items():
                        in_shard = shard_ids == shard_id
                        drop_mask[in_shard] = shard.is_surplus(
                            *probes[:, in_shard], min_documents
                        )
                    lengths = np.bincount(
                        keys.rows[drop_mask], minlength=row_slice.stop - row_slice.start
                    )
                    yield as_list_array(keys.numbers[drop_mask], lengths)

        return find_duplicate_lines.asNondeterministic()(
            _non_null_doc_id(), coalesce_to_empty().cast("binary")
        )

    def _probe_at_shards(self, docs: DataFrame, min_documents: int) -> DataFrame:
        """Return the line numbers to drop per row, salting and replicating shards by probe count."""
        keys = docs.select(
            _row_key().alias("row"), inline(_extract_line_keys(self.min_chars))
        )
        salt_hash = xxhash64("row", "number", spark_partition_id())
        probes = materialize(
            keys.withColumn("shard", pmod("high", lit(self.shard_count)))
        )
        num_salts = ceil(count("*") / PROBES_PER_TASK.of(docs.sparkSession)).alias(
            "lanes"
        )
        salt_counts = materialize(probes.groupBy("shard").agg(num_salts))
        salted_probes = skew_join(probes, salt_counts, "shard").withColumn(
            "lane", pmod(salt_hash, "lanes")
        )
        all_salts = explode(sequence(lit(0), col("lanes") - 1))
        replicas = (
            self.shards.join(salt_counts, "shard")
            .withColumn("lane", all_salts)
            .drop("lanes")
        )

        def probe_shard(probe_table: pa.Table, shard_table: pa.Table) -> pa.Table:
            drop_mask = np.zeros(len(probe_table), bool)
            if len(probe_table) and len(shard_table):
                columns = (
                    probe_table.flatten().select(["high", "low", "row.holder"]).columns
                )
                shard = LineShard(**shard_table.to_pylist()[0])
                drop_mask = shard.is_surplus(*map(as_numpy, columns), min_documents)
            return probe_table.select(["row", "number"]).filter(drop_mask)

        cogrouped = salted_probes.groupBy("shard", "lane").cogroup(
            replicas.groupBy("shard", "lane")
        )
        duplicates = cogrouped.applyInArrow(
            probe_shard, salted_probes.select("row", "number").schema
        )
        return materialize(
            duplicates.groupBy("row").agg(collect_set("number").alias("numbers"))
        )


def _non_null_doc_id() -> Column:
    return coalesce(col("doc_id").cast("bigint"), lit(-(2**63))).alias("holder")


def _row_key() -> Column:
    """Return a join key of id and text hash. Rows with equal keys have the same lines removed."""
    return struct(_non_null_doc_id(), xxhash64("text").alias("digest"))


def _extract_line_keys(min_chars: int, once_each: bool = False) -> Column:
    """Return the ``number`` and hash of each eligible line; ``once_each`` deduplicates per text."""

    @arrow_udf("array<struct<number int, high bigint, low bigint>>")
    def hash_lines(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in steps(texts, BYTES_PER_BATCH):
                keys = pa.table(
                    compute_line_keys(texts[row_slice].to_pylist(), min_chars)._asdict()
                )
                if once_each:
                    distinct_keys = keys.group_by(["rows", "high", "low"]).aggregate(
                        [("numbers", "min")]
                    )
                    keys = distinct_keys.sort_by("rows").select(
                        ["rows", "numbers_min", "high", "low"]
                    )
                row_indices, *fields = map(as_numpy, keys.columns)
                lines = pa.StructArray.from_arrays(fields, ["number", "high", "low"])
                yield as_list_array(
                    lines,
                    np.bincount(
                        row_indices, minlength=row_slice.stop - row_slice.start
                    ),
                )

    return hash_lines.asNondeterministic()(coalesce_to_empty().cast("binary"))


def _remove_lines(line_numbers: Column) -> Column:
    """Remove the given lines from ``text``. Only affected texts are sent from the JVM to Python."""

    @arrow_udf("binary")
    def drop_lines(texts: pa.Array, lines_to_drop: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), lines_to_drop.to_pylist())
        return pa.array(
            [text and remove_lines(text, numbers) for text, numbers in pairs],
            pa.binary(),
        )

    affected_text = when(array_size(line_numbers) > 0, col("text").cast("binary"))
    return coalesce(drop_lines(affected_text, line_numbers).cast("string"), "text")
