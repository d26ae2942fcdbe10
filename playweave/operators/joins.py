"""Skew-tolerant joins for data where a hot key, such as a hit track, has a large share of rows."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from playweave.session import ROWS_PER_KEY, Threshold
from playweave.sources.scratch import materialize

MAX_HOT_KEYS = 10_000
SAMPLED_ROWS_PER_SALT = 100


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    costly: bool = False,
    lane_rows: Threshold = ROWS_PER_KEY,
) -> DataFrame:
    """Join ``left``, whose keys may be skewed, to ``right`` with a left, inner, semi or anti join.

    If either side is small enough to broadcast, skew is harmless and this is a plain join.
    Otherwise hot keys are detected by sampling and salted to about ``lane_rows`` rows per salt,
    and only their rows in ``right`` are replicated. This reads ``left`` twice, so set ``costly``
    to materialize it first instead of recomputing it.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if is_broadcastable(right) or is_broadcastable(left):
        return left.join(right, keys, how)
    if costly:
        left = materialize(left)

    key_hash = xxhash64(*keys)
    hot_keys = broadcast(
        _find_hot_keys(left.select(key_hash.alias("_hash")), lane_rows)
    )
    num_salts = coalesce("_lanes", lit(1))

    def add_salt(df, salt):
        with_salt_counts = df.withColumn("_hash", key_hash).join(
            hot_keys, "_hash", "left"
        )
        return with_salt_counts.select(*df.columns, salt.alias("_lane"))

    # Hashing the partition id spreads even identical rows, and is stable across task retries.
    salted = add_salt(
        left, pmod(xxhash64(spark_partition_id(), *left.columns), num_salts)
    )
    replicated = add_salt(right, explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*keys, "_lane"], how).drop("_lane")


def split_hot_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into non-skewed rows and hot-key rows (None if no hot keys are detected)."""
    if is_broadcastable(df):
        return df, None
    key_hash = xxhash64(*keys)
    hot_keys = broadcast(
        _find_hot_keys(df.select(key_hash.alias("_hash")), ROWS_PER_KEY)
    )
    if hot_keys.isEmpty():
        return df, None
    is_hot = key_hash == col("_hash")
    return df.join(hot_keys, is_hot, "left_anti"), df.join(
        hot_keys, is_hot, "left_semi"
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_totals(df: DataFrame, *totals: DataFrame) -> DataFrame:
    """Add the columns of single-row DataFrames to every row, as scalar subqueries."""
    for total in totals:
        subquery = total.select(struct(*total.columns)).scalar()
        df = df.withColumn("_total", subquery).select(*df.columns, "_total.*")
    return df


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the broadcast threshold."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        int(str(estimated_bytes)) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def _find_hot_keys(hashes: DataFrame, lane_rows: Threshold) -> DataFrame:
    """Sample the key hashes and return those that need more than one salt.

    Any key cut off by ``MAX_HOT_KEYS`` has under 0.01% of the rows.
    """
    rows_per_salt = lane_rows.of(hashes.sparkSession)
    fraction = min(1.0, SAMPLED_ROWS_PER_SALT / rows_per_salt)
    num_salts = ceil(count("*") / (fraction * rows_per_salt)).alias("_lanes")
    salt_counts = hashes.sample(fraction, seed=0).groupBy("_hash").agg(num_salts)
    return materialize(
        salt_counts.filter("_lanes > 1").orderBy(desc("_lanes")).limit(MAX_HOT_KEYS)
    )
