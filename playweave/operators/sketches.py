"""Single-pass approximate aggregates over the history that shuffle only fixed-size sketches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    date_format,
    explode,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    xxhash64,
)

from playweave.functions.plays import normalize_play_count
from playweave.kernels.frequent import summarize_plays
from playweave.operators.joins import with_totals
from playweave.operators.plays import USER_ITEM_KEYS, with_density
from playweave.operators.ranking import rank_order, top_overall
from playweave.sources.scratch import materialize

# Theta sketches with 2^14 entries are exact up to that many values, with about 0.8% error beyond.
SKETCH_BITS = 14
WHOLE_PERIOD = "all"


def estimate_matrix_sizes(history_df: DataFrame) -> DataFrame:
    """Estimate distinct users, items and user-item pairs per month, and merge them for a total."""
    distinct_keys = {
        "user_count": ["user_id"],
        "item_count": ["item_id"],
        "cells": USER_ITEM_KEYS,
    }
    month = trunc(col("played_at").cast("date"), "month")
    monthly_df = history_df.groupBy(month.alias("month")).agg(
        count("*").alias("history_rows"),
        *[
            theta_sketch_agg(xxhash64(*key_cols), SKETCH_BITS).alias(name)
            for name, key_cols in distinct_keys.items()
        ],
    )
    periods = array_compact(array(date_format("month", "yyyy-MM"), lit(WHOLE_PERIOD)))
    estimates = [
        theta_sketch_estimate(theta_union_agg(name, SKETCH_BITS)).alias(name)
        for name in distinct_keys
    ]
    return with_density(
        monthly_df.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(F.sum("history_rows").alias("history_rows"), *estimates)
    )


def estimate_most_played(history_df: DataFrame, n: int, error: float) -> DataFrame:
    """Return the top ``n`` items by ``estimated_plays``, accurate to ``error`` * ``all_plays``."""
    num_counters = max(n, math.ceil(1 / error))
    plays_df = history_df.select(
        "item_id", normalize_play_count().alias("plays")
    ).where("plays > 0")
    schema = (
        f"item_id {plays_df.schema['item_id'].dataType.simpleString()}, plays bigint"
    )
    summaries_df = plays_df.mapInPandas(
        lambda batches: summarize_plays(batches, num_counters), schema
    )
    merged_df = materialize(
        summaries_df.groupBy("item_id").agg(F.sum("plays").alias("estimated_plays"))
    )
    top_items_df = top_overall(
        merged_df.dropna(subset="item_id"), rank_order("estimated_plays"), n
    )
    return with_totals(
        top_items_df, merged_df.agg(F.sum("estimated_plays").alias("all_plays"))
    )
