"""Jobs that serve recommendation requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode_outer, zeroifnull

from playweave.functions.plays import normalize_play_count
from playweave.operators.browsing import (
    build_cold_start_responses,
    build_similar_track_responses,
)
from playweave.operators.popularity import sum_catalog_plays
from playweave.operators.serving import OK, answer_requests, readable_reasons
from playweave.plans.common import (
    to_track_columns,
    publish,
    read_history,
    service_model,
    build_training_cells,
)
from playweave.sources.inputs import read_items, read_table
from playweave.sources.schemas import BROWSE_CALLS, RECOMMEND_REQUESTS, TRACKS
from playweave.sources.scratch import resolve_output_folder
from playweave.sources.tables import Table


def serve_recommend_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    request_dir: str | None = None,
    recall: float | None = None,
) -> DataFrame:
    """Serve each request using its model type, list length and liked tracks, or an error code.

    Returns one row per recommendation, or a single rank-0 row for an error or an empty list. Reads
    requests from ``request_dir`` if given. Loads models from ``model_dir`` if given, otherwise
    trains them. Writes one JSON line per request to ``responses``, and rejected requests with
    their errors to ``rejected_requests``.
    """
    folder = resolve_output_folder(spark, output_dir)
    requests = read_table(spark, request_dir or data_dir, RECOMMEND_REQUESTS)
    cells = build_training_cells(read_history(spark, data_dir))
    model = service_model(spark, data_dir, cells, folder, model_dir, recall)
    responses = Table(spark, f"{folder}/responses", file_format="json").replace(
        answer_requests(model, requests, cells)
    )
    statuses = responses.select("request_id", "status_code", "error")
    rejected = statuses.filter(col("status_code") != OK)
    publish(requests.join(rejected, "request_id"), folder, "rejected_requests")
    entries = _explode_entries(responses, "recommendations")
    return entries.select("request_id", "rank", "status_code", "entry.*")


def serve_similar_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    call_dir: str | None = None,
    recall: float | None = None,
) -> DataFrame:
    """Serve each similar-tracks request using its model type and list length, or an error code.

    Returns one row per similar track with its score, title and artist, or a single rank-0 row for
    an error or an empty list. Reads requests from ``call_dir`` if given. Loads models from
    ``model_dir`` if given, otherwise trains them. Writes one JSON line per request to
    ``similar_responses``.
    """
    folder = resolve_output_folder(spark, output_dir)
    calls = read_table(spark, call_dir or data_dir, BROWSE_CALLS)
    cells = None if model_dir else build_training_cells(read_history(spark, data_dir))
    model = service_model(spark, data_dir, cells, folder, model_dir, recall)
    responses = to_track_columns(
        build_similar_track_responses(model, calls, read_items(spark, data_dir, TRACKS))
    )
    published = Table(spark, f"{folder}/similar_responses", file_format="json").replace(
        responses
    )
    entry_exprs = [
        "entry.track_id AS similar_track_id",
        "entry.score",
        "entry.title",
        "entry.artist",
    ]
    entries = _explode_entries(published, "similar_tracks")
    return entries.selectExpr(
        "call_id", "rank", "status_code", "track_id", *entry_exprs
    )


def serve_cold_start_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    call_dir: str | None = None,
) -> DataFrame:
    """Serve cold-start requests with popular tracks, capped per artist.

    Applies each request's genre and list length. Returns one row per recommendation, or a single
    rank-0 row for an empty list. Reads requests from ``call_dir`` if given. Writes one JSON line
    per request to ``cold_start_responses``.
    """
    plays = read_history(spark, data_dir).withColumn(
        "total_plays", normalize_play_count()
    )
    tracks = sum_catalog_plays(read_items(spark, data_dir, TRACKS), plays)
    responses = build_cold_start_responses(
        read_table(spark, call_dir or data_dir, BROWSE_CALLS), tracks
    )
    path = f"{resolve_output_folder(spark, output_dir)}/cold_start_responses"
    entries = _explode_entries(
        Table(spark, path, file_format="json").replace(responses), "recommendations"
    )
    return entries.select("call_id", "rank", "entry.track_id", "entry.total_plays")


def explain_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return human-readable recommendation reasons for requests that ask for an explanation."""
    return readable_reasons(read_table(spark, data_dir, RECOMMEND_REQUESTS))


def _explode_entries(responses: DataFrame, array_col: str) -> DataFrame:
    """Explode ``array_col`` into ``entry`` rows with a 1-based ``rank``, or 0 if null or empty."""
    exploded = responses.select(
        "*", posexplode_outer(array_col).alias("place", "entry")
    )
    return exploded.withColumn("rank", zeroifnull(col("place") + 1))
