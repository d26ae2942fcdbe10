"""Aggregates listening history into the cells of the user-item matrix.

A cells DataFrame has one row per ``user_id`` and ``item_id``, with ``history_rows``,
``total_plays``, ``confidence`` and ``last_played``. It is built with map-side partial aggregation
on both ids, which reduces skew from a hit track or a shared account before any join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    lit,
    try_divide,
    zeroifnull,
)

from playweave.functions.plays import normalize_play_count, listen_confidence
from playweave.operators.joins import skew_join, union_by_name
from playweave.operators.ranking import add_row_index

USER_ITEM_KEYS = ["user_id", "item_id"]


def build_listening_cells(history: DataFrame) -> DataFrame:
    """Aggregate the service's history into cells, with listening time adding to the confidence."""
    return history.groupBy(USER_ITEM_KEYS).agg(
        count("*").alias("history_rows"),
        F.sum(normalize_play_count()).alias("total_plays"),
        F.sum(listen_confidence()).alias("confidence"),
        F.max("played_at").alias("last_played"),
    )


def merge_cells(*dfs: DataFrame) -> DataFrame:
    """Sum several cells DataFrames by user and item, dropping ``last_played``."""
    sums = (
        F.sum(name).alias(name)
        for name in ("history_rows", "total_plays", "confidence")
    )
    return union_by_name(dfs).groupBy(USER_ITEM_KEYS).agg(*sums)


def build_song_cells(interactions: DataFrame) -> DataFrame:
    """Aggregate the trainer's interactions into cells.

    These have no listening time, and a null play count is treated as 0.
    """
    plays = zeroifnull("play_count")
    return interactions.groupBy(USER_ITEM_KEYS).agg(
        count("*").alias("history_rows"),
        F.sum(plays).alias("total_plays"),
        F.sum(greatest(plays, lit(0))).cast("double").alias("confidence"),
        F.max("last_played").alias("last_played"),
    )


def to_history_rows(events: DataFrame) -> DataFrame:
    """Convert feedback events to single-play history rows.

    ``played_at`` falls back to ``received_at`` if the device sent no timestamp.
    """
    return events.select(
        "event_id",
        "user_id",
        col("track_id").alias("item_id"),
        lit(1).cast("bigint").alias("play_count"),
        col("listen_seconds").alias("total_listen_time"),
        coalesce("played_at", "received_at").alias("played_at"),
        "received_at",
    )


def extract_feedback_plays(events: DataFrame) -> DataFrame:
    """Convert events that have a user and a track to history rows, deduplicated by ``event_id``."""
    return (
        to_history_rows(events)
        .dropna(subset=USER_ITEM_KEYS)
        .dropDuplicates(["event_id"])
    )


def compute_user_activity(
    history: DataFrame, accounts: DataFrame | None = None
) -> DataFrame:
    """Compute ``history_rows`` and ``total_plays`` per user; 0 for ``accounts`` without history."""
    row_counts = history.select(
        "user_id",
        lit(1).alias("history_rows"),
        normalize_play_count().alias("total_plays"),
    )
    return compute_user_totals(row_counts, accounts)


def compute_user_totals(
    cells: DataFrame, accounts: DataFrame | None = None
) -> DataFrame:
    """Compute the same totals as :func:`compute_user_activity`, from cells."""
    if accounts is not None:
        cells = cells.unionByName(accounts.select("user_id"), allowMissingColumns=True)
    return cells.groupBy("user_id").agg(
        zeroifnull(F.sum("history_rows")).alias("history_rows"),
        zeroifnull(F.sum("total_plays")).alias("total_plays"),
    )


def of_users(rows: DataFrame, users: DataFrame) -> DataFrame:
    """Filter ``rows`` to the given ``users``, which should be unique by ``user_id``."""
    return skew_join(rows, users.select("user_id"), "user_id", "left_semi")


def index_by_first_appearance(history: DataFrame, id_col: str) -> DataFrame:
    """Assign each distinct id a zero-based ``idx``, ordered by its lowest ``history_id``."""
    first_seen = history.groupBy(id_col).agg(F.min("history_id").alias("first_row"))
    return add_row_index(first_seen, ["first_row"], "idx").drop("first_row")


def summarize_matrix(cells: DataFrame) -> DataFrame:
    """Return one row with the matrix's size, density and sparsity."""
    sizes = cells.agg(
        zeroifnull(F.sum("history_rows")).alias("history_rows"),
        count_distinct("user_id").alias("user_count"),
        count_distinct("item_id").alias("item_count"),
        count("*").alias("cells"),
    )
    return with_density(sizes).withColumn("sparsity", 1 - col("density"))


def with_density(sizes: DataFrame) -> DataFrame:
    """Add the matrix ``density``, using doubles since users x items may overflow a bigint."""
    matrix_size = col("user_count").cast("double") * col("item_count")
    return sizes.withColumn("density", try_divide("cells", matrix_size))
