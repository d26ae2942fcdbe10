"""Jobs that profile listeners by their recent plays and stated preferences."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playweave.operators.history import (
    PROFILE_ROWS,
    PROFILE_TOP_SONGS,
    genre_counts,
    get_most_played_rows,
    build_profile_pages,
    get_recent_rows,
    with_labels,
)
from playweave.operators.preferences import find_matching_songs, sample_matching_songs
from playweave.operators.splits import SEED
from playweave.plans.common import to_song_columns, publish
from playweave.sources.inputs import read_items, read_table
from playweave.sources.schemas import INTERACTIONS, LISTENERS, SONGS


def recent_history(spark: SparkSession, data_dir: str, rows: int = 10) -> DataFrame:
    """Return each listener's most recent interactions, with genre and display label."""
    recent = _read_labelled_recent_rows(spark, data_dir, rows)
    output_cols = ["item_id", "play_count", "last_played", "genre", "label"]
    return to_song_columns(
        recent.select("user_id", col("recency").alias("rank"), *output_cols)
    )


def genre_distribution(
    spark: SparkSession, data_dir: str, rows: int = PROFILE_ROWS
) -> DataFrame:
    """Count each listener's most recent interactions by genre."""
    return genre_counts(_read_labelled_recent_rows(spark, data_dir, rows))


def most_played_songs(
    spark: SparkSession,
    data_dir: str,
    rows: int = PROFILE_ROWS,
    n: int = PROFILE_TOP_SONGS,
) -> DataFrame:
    """Return the most played songs among each listener's most recent interactions."""
    top_songs = get_most_played_rows(
        get_recent_rows(read_items(spark, data_dir, INTERACTIONS), rows), n
    )
    labelled = with_labels(top_songs, read_items(spark, data_dir, SONGS))
    return to_song_columns(
        labelled.select("user_id", "rank", "item_id", "play_count", "label")
    )


def listener_profile_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rows: int = PROFILE_ROWS,
) -> DataFrame:
    """Return each listener's play totals, top genre and top song over their recent interactions.

    Writes ``listener_profiles``, which also includes genre counts and most played songs.
    """
    profiles = build_profile_pages(_read_labelled_recent_rows(spark, data_dir, rows))
    published = publish(profiles, output_dir, "listener_profiles", ["user_id"])
    return published.drop("genre_counts", "most_played")


def preference_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return songs matching each listener's preferred genres and energy, or all if none match."""
    listeners = read_table(spark, data_dir, LISTENERS)
    return to_song_columns(
        find_matching_songs(listeners, read_items(spark, data_dir, SONGS))
    )


def sample_candidates(
    spark: SparkSession, data_dir: str, n: int = 100, seed: int = SEED
) -> DataFrame:
    """Return a reproducible random sample of the songs matching each listener's preferences."""
    listeners = read_table(spark, data_dir, LISTENERS)
    return to_song_columns(
        sample_matching_songs(listeners, read_items(spark, data_dir, SONGS), n, seed)
    )


def _read_labelled_recent_rows(
    spark: SparkSession, data_dir: str, rows: int
) -> DataFrame:
    recent = get_recent_rows(read_items(spark, data_dir, INTERACTIONS), rows)
    return with_labels(recent, read_items(spark, data_dir, SONGS))
