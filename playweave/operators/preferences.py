"""Matches songs to the stated preferences of cold-start listeners with no play history.

Songs are grouped into pools by genre and energy level, and each listener maps to a few disjoint
pools. Matching is thus an equi-join on the pool key, and sampling need not enumerate the matches.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrow_udf,
    col,
    collect_list,
    count,
    explode_outer,
    inline,
    lit,
    nanvl,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from playweave.kernels.sampling import sample_from_ranges
from playweave.operators.joins import skew_join, with_totals
from playweave.operators.ranking import add_row_index
from playweave.session import compute_partitions

# A 'low' preference matches energy below the first threshold, 'high' above the second.
LOW_ENERGY_THRESHOLD = 0.5
HIGH_ENERGY_THRESHOLD = 0.7

POOL_KEYS = ["genre", "level"]
ANY_ENERGY = "any"
CATALOG_POOL = "catalog"


def find_matching_songs(listeners: DataFrame, songs: DataFrame) -> DataFrame:
    """Return each listener's matching songs, or all songs flagged ``is_fallback`` if none match."""
    pool_songs = _assign_songs_to_pools(songs)
    listener_pools = _select_listener_pools(
        listeners, pool_songs.select(POOL_KEYS).distinct()
    )
    matches = skew_join(
        listener_pools.select("user_id", inline("pools")),
        pool_songs,
        POOL_KEYS,
        "inner",
    )
    is_fallback = col("level") == CATALOG_POOL
    return matches.select("user_id", "item_id", is_fallback.alias("is_fallback"))


def sample_matching_songs(
    listeners: DataFrame, songs: DataFrame, n: int, seed: int
) -> DataFrame:
    """Sample up to ``n`` of each listener's matching songs, uniformly and without replacement.

    Songs are indexed in pool order, positions are sampled per listener, and only those positions
    are joined back, so the cost scales with the sample size rather than the number of matches.
    """
    pool_songs = add_row_index(
        _assign_songs_to_pools(songs), [*POOL_KEYS, "item_id"], "position"
    )
    pools = pool_songs.groupBy(POOL_KEYS).agg(
        F.min("position").alias("start"), count("*").alias("size")
    )
    total_size = aggregate("pools.size", lit(0).cast("bigint"), lambda acc, x: acc + x)

    @arrow_udf("array<bigint>")
    def sample_positions(
        seeds: pa.Array, starts: pa.Array, sizes: pa.Array
    ) -> pa.Array:
        return sample_from_ranges(seeds, starts, sizes, n)

    positions = sample_positions(
        xxhash64(lit(seed), "user_id"), "pools.start", "pools.size"
    )
    samples = (
        _select_listener_pools(listeners, pools)
        .withColumns({"candidate_count": total_size, "positions": positions})
        .select(
            "user_id",
            "candidate_count",
            posexplode("positions").alias("turn", "position"),
        )
    )
    sampled_songs = skew_join(
        samples,
        pool_songs.select("position", "item_id"),
        "position",
        "inner",
        costly=True,
    )
    draw_no = (col("turn") + 1).alias("draw_no")
    return sampled_songs.select("user_id", draw_no, "candidate_count", "item_id")


def _assign_songs_to_pools(songs: DataFrame) -> DataFrame:
    """Explode each song into one row per pool it belongs to."""
    energy = nanvl("energy", lit(None))
    level = when(energy < LOW_ENERGY_THRESHOLD, "low").when(
        energy > HIGH_ENERGY_THRESHOLD, "high"
    )
    pools = array(
        struct("genre", lit(ANY_ENERGY).alias("level")),
        struct("genre", level.alias("level")),
        struct(lit("").alias("genre"), lit(CATALOG_POOL).alias("level")),
    )
    return songs.select(inline(pools), "item_id").dropna(subset=POOL_KEYS)


def _select_listener_pools(listeners: DataFrame, pools: DataFrame) -> DataFrame:
    """Collect each listener's matching ``pools`` into an array, defaulting to the catalog pool."""
    energy_preference = col("energy_preference")
    preferences = listeners.select(
        "user_id",
        explode_outer(array_distinct(split("favorite_genres", ","))).alias("genre"),
        when(energy_preference.isin("low", "high"), energy_preference)
        .otherwise(ANY_ENERGY)
        .alias("level"),
    )
    pool_lookup = pools.select(*POOL_KEYS, struct(*pools.columns).alias("pool"))
    catalog_pool = pool_lookup.filter(col("level") == CATALOG_POOL)
    matched = (
        skew_join(preferences, pool_lookup, POOL_KEYS)
        .repartition(compute_partitions(listeners.sparkSession), "user_id")
        .groupBy("user_id")
        .agg(sort_array(collect_list("pool")).alias("granted"))
    )
    selected_pools = when(size("granted") > 0, col("granted")).otherwise(
        col("fallback")
    )
    with_fallback = with_totals(
        matched, catalog_pool.agg(collect_list("pool").alias("fallback"))
    )
    return with_fallback.select("user_id", selected_pools.alias("pools"))
