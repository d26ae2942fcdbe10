"""Jobs for content-based recommendation and track similarity using audio features.

If ``model_dir`` is given, the jobs load the content model saved there instead of fitting one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from playweave.operators.arrivals import (
    add_new_tracks,
    get_neighbour_table,
    initialize_neighbour_lists,
)
from playweave.operators.diversity import rerank_for_diversity
from playweave.operators.history import with_titles
from playweave.operators.hybrid import CANDIDATES_PER_ENTRY
from playweave.operators.search import open_catalog
from playweave.operators.serving import with_liked_tracks
from playweave.plans.common import (
    to_track_columns,
    load_content_and_cells,
    publish,
    load_or_fit_content_model,
)
from playweave.sources.inputs import read_items, read_table
from playweave.sources.schemas import RECOMMEND_REQUESTS, TRACKS
from playweave.sources.scratch import materialize, resolve_output_folder


def content_recommend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    n: int = 20,
) -> DataFrame:
    """For each user with history, recommend the unheard tracks closest to their taste profile.

    Writes ``content_lists``.
    """
    content_model, interactions = load_content_and_cells(spark, data_dir, model_dir)
    recommendations = with_titles(
        content_model.recommend(interactions, n), read_items(spark, data_dir, TRACKS)
    )
    return publish(
        to_track_columns(recommendations),
        output_dir,
        "content_lists",
        ["user_id", "rank"],
    )


def content_similar_tracks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    n: int = 20,
) -> DataFrame:
    """Find each track's nearest neighbours by audio features. Writes ``content_neighbours``."""
    tracks = read_items(spark, data_dir, TRACKS)
    neighbours = load_or_fit_content_model(
        spark, data_dir, model_dir
    ).catalog.neighbours(n)
    titled_neighbours = to_track_columns(with_titles(neighbours, tracks, "similar_id"))
    return publish(
        titled_neighbours, output_dir, "content_neighbours", ["track_id", "rank"]
    )


def absorb_new_tracks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    list_dir: str | None = None,
    n: int = 20,
) -> DataFrame:
    """Add new tracks to the saved content model and its neighbour lists without refitting.

    Returns the stored lists, with ``list_state`` set to 'added', 'updated' or 'unchanged' relative
    to the initial build. If no lists exist yet, the lists and the model are first initialized from
    the tracks not created on the latest day. Later runs only need the new tracks as input. The
    directories default to ``content_model`` and ``neighbour_lists``.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    paths = (
        model_dir or f"{output_folder}/content_model",
        list_dir or f"{output_folder}/neighbour_lists",
    )
    tracks = read_items(spark, data_dir, TRACKS)
    neighbour_table = get_neighbour_table(spark, paths[1])
    if not neighbour_table.exists():
        created_date = col("created_at").cast("date")
        is_existing = created_date.isNull() | (
            created_date < tracks.agg(F.max(created_date)).scalar()
        )
        initialize_neighbour_lists(tracks.filter(is_existing), *paths, n)
    add_new_tracks(tracks, *paths, n)
    return neighbour_table.read()


def liked_track_recommend(
    spark: SparkSession, data_dir: str, model_dir: str | None = None, n: int = 20
) -> DataFrame:
    """Recommend tracks for each request that has liked tracks, based only on those tracks."""
    requests = with_liked_tracks(read_table(spark, data_dir, RECOMMEND_REQUESTS))
    return to_track_columns(
        load_or_fit_content_model(spark, data_dir, model_dir).recommend_from_liked(
            requests, n
        )
    )


def new_track_recommend(
    spark: SparkSession, data_dir: str, model_dir: str | None = None, n: int = 20
) -> DataFrame:
    """Recommend cold-start (never-played) tracks by taste, as factor models cannot score them."""
    content_model, interactions = load_content_and_cells(spark, data_dir, model_dir)
    unplayed_vectors = content_model.vectors.join(
        interactions.select("item_id").distinct(), "item_id", "left_anti"
    )
    catalog = open_catalog(materialize(unplayed_vectors), cosine=True)
    return to_track_columns(
        catalog.top_matches(content_model.profiles(interactions), "user_id", n)
    )


def mmr_rerank(
    spark: SparkSession, data_dir: str, model_dir: str | None = None, n: int = 20
) -> DataFrame:
    """Rerank each user's content candidates for diversity with maximal marginal relevance (MMR)."""
    content_model, interactions = load_content_and_cells(spark, data_dir, model_dir)
    candidates = content_model.recommend(interactions, CANDIDATES_PER_ENTRY * n)
    reranked = rerank_for_diversity(
        candidates.withColumn("original_rank", col("rank")), content_model, n
    )
    detail_columns = ["original_rank", col("score").alias("relevance"), "mmr_score"]
    return to_track_columns(
        reranked.select("user_id", "rank", "item_id", *detail_columns)
    )


def explain_features(
    spark: SparkSession, data_dir: str, model_dir: str | None = None, n: int = 20
) -> DataFrame:
    """Explain each content recommendation by comparing the user profile and track per feature."""
    content_model, interactions = load_content_and_cells(spark, data_dir, model_dir)
    profiles = materialize(content_model.profiles(interactions))
    recommendations = content_model.catalog.top_matches(
        profiles, "user_id", n, exclude=interactions
    )
    return to_track_columns(content_model.explain(recommendations, profiles))


def approx_content_recommend(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    n: int = 20,
    recall: float = 0.95,
) -> DataFrame:
    """Recommend tracks using cheaper approximate search at a target ``recall``; scores are exact."""
    content_model, interactions = load_content_and_cells(spark, data_dir, model_dir)
    catalog = open_catalog(content_model.vectors, cosine=True, recall=recall)
    return to_track_columns(
        catalog.top_matches(
            content_model.profiles(interactions), "user_id", n, exclude=interactions
        )
    )


def approx_similar_tracks(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    n: int = 20,
    recall: float = 0.95,
) -> DataFrame:
    """Find each track's approximate nearest neighbours at a target ``recall``, to reduce cost."""
    vectors = load_or_fit_content_model(spark, data_dir, model_dir).vectors
    return to_track_columns(
        open_catalog(vectors, cosine=True, recall=recall).neighbours(n)
    )
