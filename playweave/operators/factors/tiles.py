"""Tiled vector lookups that shuffle each vector once per tile instead of once per row."""

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playweave.functions.vectors import dot
from playweave.kernels.pairs import VectorLookup, dot_products
from playweave.operators.factors.grid import BYTES_PER_FACTOR, BYTES_PER_PAIR, MAX_TASKS
from playweave.operators.joins import is_broadcastable, skew_join, union_by_name
from playweave.session import BAND_BYTES

TILE = "_tile"


def score_pairs(
    pairs: DataFrame,
    users: DataFrame,
    items: DataFrame,
    num_factors: int,
    output_col: str,
) -> DataFrame:
    """Add the dot product of each user-item pair, or null if either id has no vector.

    If one side can be broadcast it is joined last, so no pair is shuffled with a vector. Otherwise
    both sides are hashed into buckets, and each pair is scored in the tile identified by its user
    bucket and item bucket.
    """
    sides = {"user_id": users, "item_id": items}
    aliased = {
        key: df.selectExpr(key, f"vector AS _{key}_vector") for key, df in sides.items()
    }
    first_key, last_key = sorted(
        aliased, key=lambda key: is_broadcastable(aliased[key])
    )
    if is_broadcastable(aliased[last_key]):
        joined = skew_join(
            skew_join(pairs, aliased[first_key], first_key), aliased[last_key], last_key
        )
        return joined.select(
            *pairs.columns, dot("_user_id_vector", "_item_id_vector").alias(output_col)
        )

    spark = pairs.sparkSession
    vector_buckets = (
        (users.count() + items.count())
        * num_factors
        * BYTES_PER_FACTOR
        / BAND_BYTES.of(spark)
    )
    pair_buckets = math.sqrt(pairs.count() * BYTES_PER_PAIR / BAND_BYTES.of(spark))
    core_buckets = math.isqrt(spark.sparkContext.defaultParallelism)
    buckets = math.ceil(max(vector_buckets, pair_buckets, core_buckets))
    tiled = pairs.withColumn(
        TILE,
        hash_bucket(buckets, "user_id") * buckets + hash_bucket(buckets, "item_id"),
    )
    replicas = union_by_name(
        replicate_vectors(tiled, df, key) for key, df in sides.items()
    )

    def score_tile(rows: pa.Table, lookup: VectorLookup) -> pa.Table:
        return rows.append_column(output_col, dot_products(rows, lookup))

    output_schema = pairs.select("*", lit(None).cast("double").alias(output_col)).schema
    return apply_per_tile(tiled, replicas, buckets**2, score_tile, output_schema)


def hash_bucket(num_buckets: int, *keys: str) -> Column:
    return pmod(xxhash64(*keys), lit(num_buckets))


def replicate_vectors(tiled: DataFrame, vectors: DataFrame, key: str) -> DataFrame:
    """Replicate each vector once to every tile that references its ``key``."""
    return tiled.select(TILE, key).distinct().join(vectors.select(key, "vector"), key)


def apply_per_tile(
    tiled: DataFrame,
    replicas: DataFrame,
    num_tiles: int,
    func: Callable[[pa.Table, VectorLookup], pa.Table],
    output_schema: StructType,
) -> DataFrame:
    """Cogroup rows and replicated vectors by tile, and apply ``func`` to each tile."""
    replica_cols = replicas.columns
    arrow_schema = to_arrow_schema(output_schema)

    def process_tile(rows: pa.Table, vectors: pa.Table) -> pa.Table:
        return func(
            rows.drop_columns(TILE), VectorLookup(vectors.rename_columns(replica_cols))
        ).cast(arrow_schema)

    # Use at least two partitions, since Spark would reshuffle a single one.
    num_partitions = max(2, min(num_tiles, MAX_TASKS))
    tile_id = col(TILE).cast("int")
    grouped_rows = (
        tiled.withColumn(TILE, tile_id)
        .repartitionById(num_partitions, TILE)
        .groupBy(TILE)
    )
    # Rename the columns so Spark does not treat the cogroup as an ambiguous self-join.
    renamed = replicas.withColumn(TILE, tile_id).toDF(
        *(f"own{name}" for name in replica_cols)
    )
    grouped_vectors = renamed.repartitionById(num_partitions, f"own{TILE}").groupBy(
        f"own{TILE}"
    )
    return grouped_rows.cogroup(grouped_vectors).applyInArrow(
        process_tile, output_schema
    )
