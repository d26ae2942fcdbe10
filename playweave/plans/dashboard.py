"""Jobs for the dashboard's recommendation and similar-song pages.

Jobs that train models save them in ``output_dir`` as ``dashboard_model``. If ``model_dir`` is
given, they load the models saved there instead, such as those written by ``train_models``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playweave.operators.content import ContentModel
from playweave.operators.dashboard import (
    MIN_SIMILARITY,
    DashboardModel,
    recommend_from_recent_songs,
    find_similar_within_genre,
)
from playweave.operators.diversity import rerank_for_diversity
from playweave.operators.history import with_labels
from playweave.operators.hybrid import CANDIDATES_PER_ENTRY
from playweave.operators.plays import USER_ITEM_KEYS, build_song_cells
from playweave.operators.ranking import rank_order, top_per_group
from playweave.plans.common import to_song_columns, publish
from playweave.sources.inputs import read_items, read_table
from playweave.sources.schemas import INTERACTIONS, LISTENERS, SONGS
from playweave.sources.scratch import materialize, resolve_output_folder


def three_way_blend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    n: int = 10,
) -> DataFrame:
    """Return each listener's top unheard songs with blended, ALS, content and popularity scores."""
    candidates = _load_or_train_model(
        spark, data_dir, output_dir, model_dir
    ).candidates(
        read_items(spark, data_dir, INTERACTIONS),
        CANDIDATES_PER_ENTRY * n,
        read_table(spark, data_dir, LISTENERS),
    )
    recommendations = top_per_group(candidates, ["user_id"], rank_order("score"), n)
    score_columns = ["score", "als_score", "content_score", "popularity_score"]
    return to_song_columns(
        recommendations.select(
            "user_id", "rank", "history_rows", "item_id", *score_columns
        )
    )


def dashboard_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    n: int = 10,
) -> DataFrame:
    """Rerank each listener's blended songs for diversity and label them. Writes ``dashboard_lists``."""
    output_folder = resolve_output_folder(spark, output_dir)
    model = _load_or_train_model(spark, data_dir, output_folder, model_dir)
    interactions = read_items(spark, data_dir, INTERACTIONS)
    candidates = model.candidates(interactions, CANDIDATES_PER_ENTRY * n)
    reranked = rerank_for_diversity(
        candidates.select(*USER_ITEM_KEYS, "score"), model.content, n
    )
    labelled = with_labels(reranked, read_items(spark, data_dir, SONGS))
    recommendations = to_song_columns(
        labelled.select("user_id", "rank", "item_id", "score", "label")
    )
    return publish(
        recommendations, output_folder, "dashboard_lists", ["user_id", "rank"]
    )


def song_content_recommend(
    spark: SparkSession, data_dir: str, model_dir: str | None = None, n: int = 20
) -> DataFrame:
    """Recommend the unheard songs most similar to each listener's most recently played songs."""
    content_model, _ = _load_content_and_threshold(spark, data_dir, model_dir)
    return to_song_columns(
        recommend_from_recent_songs(
            content_model, read_items(spark, data_dir, INTERACTIONS), n
        )
    )


def dashboard_similar_songs(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    n: int = 10,
    floor: float | None = None,
) -> DataFrame:
    """Return each song's nearest neighbours within its genre, with display labels.

    ``floor`` is the minimum similarity and defaults to the model's threshold.
    """
    content_model, default_threshold = _load_content_and_threshold(
        spark, data_dir, model_dir
    )
    neighbours = find_similar_within_genre(
        content_model, n, default_threshold if floor is None else floor
    )
    return _label_neighbours(neighbours, read_items(spark, data_dir, SONGS))


def als_similar_songs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    n: int = 10,
) -> DataFrame:
    """Return each played song's nearest neighbours by ALS item factors, with display labels."""
    neighbours = _load_or_train_model(
        spark, data_dir, output_dir, model_dir
    ).factors.similar_items(n)
    return _label_neighbours(neighbours, read_items(spark, data_dir, SONGS))


def _label_neighbours(neighbours: DataFrame, songs: DataFrame) -> DataFrame:
    labelled = with_labels(neighbours, songs, "similar_id")
    similarity = col("score").alias("similarity")
    return to_song_columns(
        labelled.select("item_id", "rank", "similar_id", similarity, "label")
    )


def _load_content_and_threshold(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> tuple[ContentModel, float]:
    if model_dir is None:
        return (
            ContentModel.normalized(read_items(spark, data_dir, SONGS)),
            MIN_SIMILARITY,
        )
    saved_model = DashboardModel.load(spark, model_dir)
    return saved_model.content, saved_model.similarity_floor


def _load_or_train_model(
    spark: SparkSession, data_dir: str, output_dir: str | None, model_dir: str | None
) -> DashboardModel:
    if model_dir is not None:
        return DashboardModel.load(spark, model_dir)
    interaction_matrix = materialize(
        build_song_cells(read_items(spark, data_dir, INTERACTIONS))
    )
    model = DashboardModel.fit(interaction_matrix, read_items(spark, data_dir, SONGS))
    return model.save(
        spark, f"{resolve_output_folder(spark, output_dir)}/dashboard_model"
    )
