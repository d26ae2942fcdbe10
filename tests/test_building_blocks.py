"""Tests for joins and row indexing under skew, timestamp conversion and job query plans."""

import math
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, desc, expr, spark_partition_id

from playweave.functions.times import EPOCH, epoch_micros, moment
from playweave.operators.joins import skew_join
from playweave.operators.ranking import add_row_index
from playweave.plans import listeners, matrix, popularity
from tests.support import (
    assert_same_rows,
    configured,
    get_physical_plan,
    collect_tuples,
)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the keys are 7 and a fifth of the rest are null."""
    key = expr("CASE WHEN id % 3 = 0 THEN 7 WHEN id % 5 > 0 THEN id % 1000 END")
    return spark.range(6000).withColumn("key", key)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, skewed, large_data_paths, how):
    details_df = spark.range(900).select(
        (col("id") % 600).alias("key"), col("id").alias("detail")
    )
    expected = collect_tuples(skewed.join(details_df, "key", how))
    assert_same_rows(
        collect_tuples(skew_join(skewed, details_df, "key", how)), expected
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, skewed, large_data_paths):
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = skew_join(skewed, spark.range(1000).toDF("key"), "key")
        partition_sizes = [
            size
            for _, size in collect_tuples(
                joined_df.groupBy(spark_partition_id()).count()
            )
        ]
    assert max(partition_sizes) < 6000 / 5


def test_row_index_is_contiguous_across_partitions(spark, skewed):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        indexed_df = add_row_index(skewed, [desc("key"), "id"], "position")
    assert len(indexed_df.inputFiles()) > 4
    sorted_rows = collect_tuples(skewed.orderBy(desc("key"), "id"))
    assert_same_rows(
        collect_tuples(indexed_df), [(*row, i) for i, row in enumerate(sorted_rows)]
    )


@pytest.mark.parametrize(
    "time", [datetime.min, datetime(2025, 3, 9, 2, 30, 0, 1), datetime.max]
)
def test_timestamps_convert_to_exact_epoch_microseconds(spark, time):
    micros = spark.range(1).select(epoch_micros(moment(time))).first()[0]
    assert EPOCH + timedelta(microseconds=micros) == time


def test_recent_history_applies_window_limit_before_shuffle(spark, odd):
    plan = get_physical_plan(listeners.recent_history(spark, odd.folder))
    assert "row_number(), 10, Partial" in plan


def test_scans_prune_unused_columns(spark, odd):
    assert "struct<song_id:string,play_count:bigint>" in get_physical_plan(
        popularity.popular_songs(spark, odd.folder)
    )
    assert "struct<user_id:bigint,track_id:bigint>" in get_physical_plan(
        matrix.matrix_stats(spark, odd.folder)
    )
