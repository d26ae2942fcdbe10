"""Packs tokenized documents into fixed-capacity sequences, splitting only oversized documents."""

import math
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from playweave.llm.columns import per_text
from playweave.llm.kernels.bins import pack_bins
from playweave.llm.kernels.text import offsets
from playweave.llm.kernels.tokens import ID_TYPE, WordTokenizer, split_into_chunks
from playweave.operators.ranking import collect_in_rank_order
from playweave.session import compute_partitions
from playweave.sources.scratch import materialize

MAX_SEQUENCE_LENGTH = 1024
EOS_TOKEN_ID = 2
TOKENIZER_FILE = "byte_bpe_50k.json"
CHUNKS_PER_SHARD = 8192
BYTES_PER_BATCH = 2**21


def tokenize_into_chunks(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = MAX_SEQUENCE_LENGTH,
    eos_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id`` and split into chunks of up to ``capacity``.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and the token ``ids`` as little-endian
    uint32. Only a document's first chunk may be partial. A null text is treated as empty and yields
    only the EOS token; duplicate rows yield duplicate chunks. The tokenizer is a ``tokenizers`` file,
    by default the byte-level BPE in ``$TOKENIZER_DIR``. It is broadcast, so only the driver needs it.
    """
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        path.read_text(encoding="utf-8")
    )
    eos_bytes = np.array([eos_token_id], ID_TYPE).tobytes()

    def make_encoder():
        # Disable tokenizer threads, since Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encode = WordTokenizer(tokenizer_json.value).encode
        return lambda texts: [
            split_into_chunks(ids + eos_bytes, capacity) for ids in encode(texts)
        ]

    chunks_schema = "array<struct<piece int, start bigint, length bigint, ids binary>>"
    return docs.select(
        "doc_id", inline(per_text(make_encoder, chunks_schema, BYTES_PER_BATCH))
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    pieces_per_shard: int = CHUNKS_PER_SHARD,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``, leaving no gaps between chunks.

    Chunks need a ``doc_id``, a ``piece`` and a ``length`` from 1 to ``capacity``; any other length
    raises ValueError. A full chunk forms its own sequence and is not shuffled. Partial chunks are
    hash-partitioned into shards of about ``pieces_per_shard``, so each has a representative mix of
    lengths. Each shard is packed with best-fit decreasing (smaller id first on ties), then refined
    with moves and one-for-one and two-for-one swaps. Duplicate rows are all packed, empty input
    gives empty output, and existing output columns are overwritten.
    """
    materialized = materialize(chunks.drop("sequence_id", "offset"))
    is_partial = col("length") < capacity
    is_valid = col("length").between(1, capacity).eqNullSafe(True)
    num_partial, num_invalid = materialized.agg(
        count_if(is_partial), count_if(~is_valid)
    ).first()
    if num_invalid:
        raise ValueError(f"{num_invalid} pieces have no length from 1 to {capacity}")
    num_shards = max(1, math.ceil(num_partial / pieces_per_shard))

    def pack_shard(shard: pa.Table) -> pa.Table:
        rows = pa.Table.from_struct_array(shard["row"])
        rows = rows.sort_by(
            [(name, "ascending") for name in ("doc_id", "piece", "length")]
        )
        lengths = rows["length"].to_numpy().astype(np.int64)
        bin_ids = np.zeros_like(lengths)
        starts = np.zeros_like(lengths)
        for bin_id, indices in enumerate(pack_bins(lengths, capacity)):
            bin_ids[indices], starts[indices] = bin_id, offsets(lengths[indices])[:-1]
        sequence_ids = 2 * (bin_ids * num_shards + shard["shard"][0].as_py()) + 1
        return rows.append_column("sequence_id", [sequence_ids]).append_column(
            "offset", [starts]
        )

    # Full chunks get the even sequence ids. A materialized table is read in a deterministic order,
    # so a retried task assigns the same ids.
    row_id = monotonically_increasing_id()
    full_chunks = materialized.filter(~is_partial).withColumns(
        {"sequence_id": 2 * row_id, "offset": lit(0).cast("long")}
    )
    shard_id = pmod(
        xxhash64(coalesce("doc_id", row_id), "piece", "length"), lit(num_shards)
    )
    partial_chunks = materialized.filter(is_partial).select(
        shard_id.alias("shard"), struct("*").alias("row")
    )
    by_shard = partial_chunks.repartition(
        compute_partitions(chunks.sparkSession), "shard"
    ).groupBy("shard")
    return full_chunks.union(by_shard.applyInArrow(pack_shard, full_chunks.schema))


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its token ``ids`` and its chunks' ``doc_ids`` and ``offsets``."""
    ordered_chunks = collect_in_rank_order("ids", rank="offset")
    return packed_chunks.groupBy("sequence_id").agg(
        aggregate(
            ordered_chunks, lit(b""), lambda acc, chunk: concat(acc, chunk)
        ).alias("ids"),
        collect_in_rank_order("doc_id", rank="offset").alias("doc_ids"),
        sort_array(collect_list("offset")).alias("offsets"),
    )
