"""Skew-tolerant top-k ranking and global row numbering."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    named_struct,
    sort_array,
    spark_partition_id,
)

from playweave.functions.numbers import ColumnOrName
from playweave.sources.scratch import materialize


def rank_order(value_col: str, ties: str = "item_id") -> list[Column]:
    """Return the sort order for ranking: ``value_col`` descending, then ``ties`` ascending."""
    return [desc(value_col), asc(ties)]


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the top ``n`` rows of each group, ranked from 1.

    Spark applies a literal limit on ``row_number`` both before and after the shuffle, so even a
    heavily skewed group shuffles only ``n`` rows from each input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank, row_number).filter(col(rank) <= n)


def top_overall(
    df: DataFrame, order_by: Sequence[ColumnOrName], n: int, rank: str = "rank"
) -> DataFrame:
    """Return the top ``n`` rows, ranked from 1. Only those rows reach the single-task window."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).withColumn(rank, row_number)


def add_row_index(
    df: DataFrame, order_by: Sequence[ColumnOrName], index_col: str
) -> DataFrame:
    """Add a zero-based global row index without moving the data to a single partition.

    ``order_by`` must have no ties. Rows are range-partitioned and numbered within each partition.
    Only per-partition statistics are collected, to compute each partition's offset.
    """
    sorted_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.min("_serial"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1]["_range"] + 1 if partition_stats else 0)
    start_index = 0
    for partition_id, min_serial, row_count in partition_stats:
        offsets[partition_id] = start_index - min_serial
        start_index += row_count
    offset = get(from_json(lit(json.dumps(offsets)), "array<bigint>"), "_range")
    return sorted_df.withColumn(index_col, col("_serial") + offset).drop(
        "_range", "_serial"
    )


def collect_in_rank_order(value: ColumnOrName, rank: str = "rank") -> Column:
    """Collect a group's values into an array sorted by rank. Expects input limited to the top k."""
    entries = collect_list(named_struct(lit("rank"), rank, lit("value"), value))
    return sort_array(entries)["value"]


def pack_lists(
    keys_df: DataFrame, ranked_df: DataFrame, key: str, **array_cols: ColumnOrName
) -> DataFrame:
    """Join each key's ranked values onto ``keys_df`` as arrays, empty for unmatched keys."""
    arrays_df = ranked_df.groupBy(key).agg(
        *[
            collect_in_rank_order(value).alias(name)
            for name, value in array_cols.items()
        ]
    )
    coalesced_cols = {name: coalesce(name, array()) for name in array_cols}
    return keys_df.join(arrays_df, key, "left").withColumns(coalesced_cols)
