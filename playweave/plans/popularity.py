"""Jobs that rank tracks and songs by play count."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, zeroifnull

from playweave.functions.plays import normalize_play_count
from playweave.operators.popularity import (
    MAX_ENTRIES_PER_ARTIST,
    sum_catalog_plays,
    most_played,
    build_cumulative_charts,
    build_diverse_charts,
)
from playweave.operators.sketches import estimate_most_played
from playweave.plans.common import (
    to_song_columns,
    to_track_columns,
    publish,
    read_history,
)
from playweave.sources.inputs import read_items
from playweave.sources.schemas import INTERACTIONS, TRACKS
from playweave.sources.scratch import resolve_output_folder
from playweave.sources.tables import KeyedTable


def popular_songs(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Return the most played songs, scored by play count relative to the top song."""
    interactions = read_items(spark, data_dir, INTERACTIONS)
    chart = most_played(
        interactions.withColumn("total_plays", zeroifnull("play_count")), n
    )
    return to_song_columns(chart.withColumnRenamed("score", "popularity_score"))


def cold_start_lists(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n: int = 20,
    per_artist: int = MAX_ENTRIES_PER_ARTIST,
) -> DataFrame:
    """Build overall and per-genre top tracks, capped per artist, for users without history.

    Writes ``cold_start_lists``.
    """
    plays = read_history(spark, data_dir).withColumn(
        "total_plays", normalize_play_count()
    )
    charts = build_diverse_charts(
        sum_catalog_plays(read_items(spark, data_dir, TRACKS), plays), n, per_artist
    )
    sort_cols = ["scope", "genre", "rank"]
    lists = to_track_columns(
        charts.select(*sort_cols, "item_id", "artist", "total_plays")
    )
    return publish(lists, output_dir, "cold_start_lists", sort_cols)


def daily_popularity_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n: int = 100,
    play_date: date | None = None,
) -> DataFrame:
    """Upsert each day's top tracks by cumulative plays into ``daily_charts`` and return the table.

    If ``play_date`` is given, only that day's chart is rebuilt and other days are left unchanged.
    """
    history = read_history(spark, data_dir)
    if play_date is None:
        charts = build_cumulative_charts(history, n)
    else:
        history_to_date = history.filter(col("played_at").cast("date") <= play_date)
        charts = build_cumulative_charts(history_to_date, n).filter(
            col("play_date") == play_date
        )
    charts_table = KeyedTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/daily_charts", ["play_date"]
    )
    charts_table.upsert(to_track_columns(charts))
    return charts_table.read()


def approx_popular_tracks(
    spark: SparkSession, data_dir: str, n: int = 100, error: float = 0.0001
) -> DataFrame:
    """Estimate the top tracks with fixed-size sketches, to within ``error`` times total plays."""
    chart = estimate_most_played(read_history(spark, data_dir), n, error)
    return to_track_columns(
        chart.select("rank", "item_id", "estimated_plays", "all_plays")
    )
