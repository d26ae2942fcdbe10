"""Jobs that scale audio features and build taste profiles from listening history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from playweave.functions.vectors import vector_to_columns
from playweave.operators.content import ContentModel, build_liked_interactions
from playweave.operators.features import describe_features
from playweave.operators.plays import build_listening_cells
from playweave.operators.serving import with_liked_tracks
from playweave.plans.common import (
    to_song_columns,
    to_track_columns,
    read_history,
    load_or_fit_content_model,
)
from playweave.sources.inputs import read_items, read_table
from playweave.sources.schemas import (
    APP_USERS,
    AUDIO_FEATURES,
    RECOMMEND_REQUESTS,
    SONGS,
    TRACKS,
)
from playweave.sources.scratch import resolve_output_folder


def feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scaling statistics and missing and out-of-range counts for each audio feature."""
    return describe_features(read_table(spark, data_dir, TRACKS), AUDIO_FEATURES)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each track's audio features to catalog-wide z-scores; missing values become 0."""
    content_model = load_or_fit_content_model(spark, data_dir)
    z_score_columns = vector_to_columns(
        [f"{name}_z" for name in content_model.features]
    )
    return to_track_columns(content_model.vectors.select("item_id", *z_score_columns))


def normalize_song_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the eight song features to [0, 1] over all songs; missing values become 0."""
    content_model = ContentModel.normalized(read_items(spark, data_dir, SONGS))
    scaled_columns = vector_to_columns(
        [f"{name}_norm" for name in content_model.features]
    )
    return to_song_columns(
        content_model.vectors.select("item_id", "genre", *scaled_columns)
    )


def content_save_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the content model as ``content_model``, and read every track's features back from it."""
    path = f"{resolve_output_folder(spark, output_dir)}/content_model"
    return to_track_columns(
        load_or_fit_content_model(spark, data_dir).save(spark, path).original_features()
    )


def taste_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's play-weighted mean track vector; users without plays get zeros."""
    content_model = load_or_fit_content_model(spark, data_dir)
    profiles = content_model.profiles(
        build_listening_cells(read_history(spark, data_dir)), costly=True
    )
    flat_profiles = profiles.select(
        "user_id",
        "known_items",
        "total_weight",
        *vector_to_columns(content_model.features),
    )
    users = read_table(spark, data_dir, APP_USERS).select("user_id")
    return to_track_columns(
        flat_profiles.join(users, "user_id", "full").fillna(
            0, flat_profiles.columns[1:]
        )
    )


def recency_taste_profiles(
    spark: SparkSession, data_dir: str, half_life_days: float = 30.0
) -> DataFrame:
    """Compute time-decayed taste profiles, halving a play's weight every ``half_life_days``."""
    content_model = load_or_fit_content_model(spark, data_dir)
    profiles = content_model.recent_profiles(
        read_history(spark, data_dir), half_life_days
    )
    return profiles.select("*", *vector_to_columns(content_model.features)).drop(
        "vector"
    )


def liked_track_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a taste profile from each request's liked tracks, for users without stored history."""
    content_model = load_or_fit_content_model(spark, data_dir)
    requests = with_liked_tracks(read_table(spark, data_dir, RECOMMEND_REQUESTS))
    liked_count = size("liked_track_ids").cast("bigint").alias("liked_count")
    request_counts = requests.select("request_id", liked_count)
    profiles = content_model.profiles(
        build_liked_interactions(requests), "request_id"
    ).join(request_counts, "request_id")
    return to_track_columns(
        profiles.select(
            *request_counts.columns,
            "known_items",
            *vector_to_columns(content_model.features),
        )
    )
