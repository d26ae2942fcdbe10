"""Compress vectors to one byte per subvector with product quantisation (Jegou, Douze and Schmid, 2011).

Codebooks are trained with Lloyd's algorithm (k-means). Subvectors are partitioned by position,
assigned centroid (``entry``) and salt, so partial sums are computed within each partition. After a
centroid update, only reassigned subvectors are shuffled. All arithmetic uses integers, so the
result does not depend on how rows are partitioned.
"""

import hashlib
import math
from contextlib import ExitStack
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrow_udf,
    asc_nulls_last,
    col,
    concat,
    count,
    floor,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    posexplode,
    size,
    spark_partition_id,
    transform,
    xxhash64,
)

from playweave.functions.numbers import is_finite
from playweave.kernels.arrays import as_numpy, as_vector_array
from playweave.llm.columns import make_temp_column_names
from playweave.llm.kernels.codebooks import assign, encode
from playweave.session import Threshold, compute_partitions
from playweave.sources import files
from playweave.sources.scratch import materialize, scratch_scope
from playweave.sources.storable import Persistable

SUBVECTORS_PER_TASK = Threshold("spark.playweave.corpus.partsPerTask", 2_000_000)
PARTS, ENTRIES, ROUNDS, SCALE = 16, 64, 2, 256
PARTITION_KEYS = ["position", "entry", "salt"]
PARTITION_KEYS_PER_TASK = 4
MIGRATIONS_PER_CHECKPOINT = 4


@dataclass(frozen=True)
class ProductCodebooks(Persistable):
    """Product quantisation codebooks with fixed-point centroids in units of ``1 / scale``.

    ``entries`` is indexed by subvector position, centroid and component.
    """

    entries: np.ndarray
    scale: int = SCALE

    @classmethod
    def fit(
        cls,
        vectors: DataFrame,
        parts: int = PARTS,
        entries: int = ENTRIES,
        rounds: int = ROUNDS,
        scale: int = SCALE,
    ) -> Self:
        """Split ``embedding`` into ``parts`` equal subvectors and train a codebook for each.

        Null vectors and vectors with a null or non-finite component are skipped. The rest are
        zero-padded to the maximum dimension, rounded up to a multiple of ``parts``. Centroids are
        initialised from the rows with the smallest ``vec_id`` (nulls last, ties broken by the
        smaller vector). With fewer than ``entries`` rows, codebooks are smaller or empty. Each
        round sets a centroid to the floor of its cluster's mean and leaves the centroids of empty
        clusters unchanged. Rows are not deduplicated.
        """
        if not (parts >= 1 and 1 <= entries <= 256):
            raise ValueError(
                "a code needs at least one part, and 1 to 256 entries for each"
            )
        valid_df = _filter_finite_vectors(vectors).select("vec_id", "embedding")
        num_vectors, max_dim = valid_df.agg(
            count("*"), F.max(size("embedding"))
        ).first()
        sub_dim = math.ceil((max_dim or 1) / parts)
        fixed_point_df = valid_df.select(
            "vec_id", _to_fixed_point(scale, parts * sub_dim).alias("vector")
        )
        seeds = (
            fixed_point_df.orderBy(asc_nulls_last("vec_id"), "vector")
            .limit(entries)
            .collect()
        )
        initial_centroids = np.array([seed["vector"] for seed in seeds], np.int64)
        codebooks = cls(
            initial_centroids.reshape(len(seeds), parts, sub_dim).swapaxes(0, 1), scale
        )
        if not (num_vectors and rounds):
            return codebooks
        with scratch_scope(), ExitStack() as cache_stack:
            subvectors = PartitionedSubvectors(
                fixed_point_df, num_vectors, codebooks, cache_stack
            )
            codebooks = subvectors.updated(codebooks)
            for _ in range(1, rounds):
                subvectors.migrate(codebooks)
                codebooks = subvectors.updated(codebooks)
        return codebooks

    def write(self, spark: SparkSession, folder: str) -> None:
        payload = {
            "scale": self.scale,
            "shape": self.entries.shape,
            "entries": self._components(),
        }
        files.write_json(spark, f"{folder}/codebooks.json", payload)

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Self:
        payload = files.read_json(spark, f"{folder}/codebooks.json")
        return cls(
            np.array(payload["entries"], np.int64).reshape(payload["shape"]),
            payload["scale"],
        )

    @property
    def sha256(self) -> str:
        """Digest of all centroid components, used to check that two sets of codes are comparable."""
        return hashlib.sha256(
            ",".join(map(str, self._components())).encode()
        ).hexdigest()

    def encode(self, vectors: DataFrame) -> DataFrame:
        """Add or overwrite the ``code`` and squared ``error`` columns for each ``embedding``.

        Each subvector maps to its nearest centroid, with ties broken by the lower index. Rows that
        :meth:`fit` would skip are dropped, shorter vectors are zero-padded, and longer vectors
        raise an error.
        """
        parts, _, sub_dim = self.entries.shape
        broadcast_centroids = vectors.sparkSession.sparkContext.broadcast(self.entries)

        @arrow_udf("code binary, error bigint")
        def encode_udf(batch: pa.Array) -> pa.Array:
            matrix = as_numpy(batch.flatten()).reshape(len(batch), parts * sub_dim)
            codes, errors = encode(matrix, broadcast_centroids.value)
            fields = [pa.array(codes, pa.binary()), errors]
            return pa.StructArray.from_arrays(fields, ["code", "error"])

        (temp_col,) = make_temp_column_names(vectors, "coded")
        encoded = _filter_finite_vectors(vectors).withColumn(
            temp_col, encode_udf(_to_fixed_point(self.scale, parts * sub_dim))
        )
        return encoded.withColumns(
            {field: col(temp_col)[field] for field in ("code", "error")}
        ).drop(temp_col)

    def decode(self, codes: DataFrame) -> DataFrame:
        """Reconstruct ``embedding`` from each ``code``, using the midpoint of each fixed-point step."""
        broadcast_centroids = codes.sparkSession.sparkContext.broadcast(
            (self.entries + 0.5) / self.scale
        )

        @arrow_udf("array<double>")
        def decode_udf(batch: pa.Array) -> pa.Array:
            centroid_ids = np.frombuffer(b"".join(batch.to_pylist()), np.uint8).reshape(
                len(batch), -1
            )
            subvectors = broadcast_centroids.value[
                np.arange(len(broadcast_centroids.value)), centroid_ids
            ]
            return as_vector_array(subvectors.reshape(len(batch), -1))

        return codes.filter(isnotnull("code")).withColumn(
            "embedding", decode_udf("code")
        )

    def _components(self) -> list[int]:
        return self.entries.ravel().tolist()


class PartitionedSubvectors:
    """Subvectors, held in ``members`` and partitioned by position, assigned centroid and salt.

    Salting limits each partition key to a fraction of a task's data, even if every subvector at a
    position is assigned to one centroid. The data is cached, and lost partitions are recomputed.
    """

    def __init__(
        self,
        vectors: DataFrame,
        num_vectors: int,
        initial_codebooks: ProductCodebooks,
        cache_stack: ExitStack,
    ):
        spark, (parts, _, sub_dim) = (
            vectors.sparkSession,
            initial_codebooks.entries.shape,
        )
        min_tasks = math.ceil(num_vectors * parts / SUBVECTORS_PER_TASK.of(spark))
        self.spark = spark
        self.tasks = max(compute_partitions(spark), min_tasks)
        self._cached = cache_stack
        self.salts = math.ceil(PARTITION_KEYS_PER_TASK * self.tasks / parts)
        self.migrations = 0
        salt = pmod(xxhash64("vec_id", spark_partition_id()), lit(self.salts))
        slices = array(
            *(F.slice("vector", 1 + i * sub_dim, sub_dim) for i in range(parts))
        )
        subvectors = vectors.withColumn("salt", salt.cast("int")).select(
            "salt", posexplode(slices).alias("position", "part")
        )
        self.members = self._settled(
            subvectors.withColumn("entry", self._nearest(initial_codebooks))
        )

    def updated(self, codebooks: ProductCodebooks) -> ProductCodebooks:
        """Recompute each centroid as its cluster's mean. Only partial aggregates are shuffled."""
        entries = codebooks.entries.copy()
        sum_cols = [f"sum_{i}" for i in range(entries.shape[2])]
        sums = [F.sum(col("part")[i]).alias(name) for i, name in enumerate(sum_cols)]
        partial_sums = self.members.groupBy(PARTITION_KEYS).agg(
            count("*").alias("members"), *sums
        )
        totals = [F.sum(col(name).cast("decimal(28)")) for name in sum_cols]
        cluster_sums = partial_sums.groupBy("position", "entry").agg(
            F.sum("members"), *totals
        )
        for position, entry, cluster_size, *component_sums in cluster_sums.collect():
            entries[position, entry] = [
                int(total) // cluster_size for total in component_sums
            ]
        return replace(codebooks, entries=entries)

    def migrate(self, codebooks: ProductCodebooks) -> None:
        """Reassign subvectors to their nearest centroid, shuffling only those that changed.

        Reassigned rows get new salts, so each partition key stays within one partition. Every
        migration doubles the query plan, so the data is periodically checkpointed and repartitioned.
        """
        self.migrations += 1
        salt = col("salt") % self.salts + self.migrations * self.salts
        with self._cached.pop_all():
            if self.migrations % MIGRATIONS_PER_CHECKPOINT == 0:
                self.members = self._settled(materialize(self.members))
            with_nearest = self._held(
                self.members.withColumn("nearest", self._nearest(codebooks))
            )
            reassigned = with_nearest.filter("nearest != entry").withColumn(
                "entry", col("nearest")
            )
            repartitioned = self._settled(
                reassigned.withColumn("salt", salt).drop("nearest")
            )
        self.members = (
            with_nearest.filter("nearest = entry").drop("nearest").union(repartitioned)
        )

    def _nearest(self, codebooks: ProductCodebooks) -> Column:
        broadcast_centroids = self.spark.sparkContext.broadcast(codebooks.entries)

        @arrow_udf("int")
        def nearest_centroid_udf(positions: pa.Array, parts: pa.Array) -> pa.Array:
            matrix = as_numpy(parts.flatten()).reshape(
                len(parts), broadcast_centroids.value.shape[2]
            )
            return pa.array(
                assign(as_numpy(positions), matrix, broadcast_centroids.value)
            )

        return nearest_centroid_udf("position", "part")

    def _settled(self, parts: DataFrame) -> DataFrame:
        return self._held(parts.repartition(self.tasks, *PARTITION_KEYS))

    def _held(self, parts: DataFrame) -> DataFrame:
        self._cached.callback(parts.unpersist)
        parts.persist().count()
        return parts


def _filter_finite_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.filter(forall("embedding", is_finite))


def _to_fixed_point(scale: int, dim: int) -> Column:
    """Convert each component to ``floor(scale * x)`` and zero-pad the vector to ``dim``.

    Values are clamped so that the squared error cannot overflow 64 bits.
    """
    limit = lit(float(math.isqrt((2**63 - 1) // dim) // 2))
    fixed_point = transform(
        "embedding",
        lambda x: floor(greatest(least(x.cast("double") * scale, limit), -limit)),
    )
    return concat(
        fixed_point, array_repeat(lit(0).cast("bigint"), dim - size("embedding"))
    )
