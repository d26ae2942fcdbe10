"""Build responses for the API calls that need no user: similar tracks and cold start."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    isnull,
    least,
    lit,
    regexp_extract,
    size,
    struct,
    when,
)

from playweave.functions.numbers import safe_divide
from playweave.functions.text import COLD_START_ROUTE, SIMILAR_PATH_PATTERN
from playweave.operators.history import with_titles
from playweave.operators.hybrid import HybridModel
from playweave.operators.joins import skew_join, union_by_name
from playweave.operators.popularity import (
    CHART_KEYS,
    chart_key,
    select_chart_candidates,
)
from playweave.operators.ranking import rank_order, collect_in_rank_order, add_row_index
from playweave.operators.serving import BAD_REQUEST, OK, UNPROCESSABLE
from playweave.sources.requests import DEFAULT_LENGTH, INTEGER_TEXT
from playweave.sources.scratch import materialize

DEFAULT_SIMILARITY_MODEL = "als"


def build_similar_track_responses(
    model: HybridModel, calls: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return one response per similar-tracks call, using that call's ``model_type`` and ``n``.

    Each entry in ``similar_tracks`` has an id, title, artist and score. Unknown tracks get an empty
    list, and neighbours no longer in the catalog are dropped. Lookups are deduplicated by track and
    model, and each call is joined only to the list truncated to its ``n``.
    """
    search_by_model: dict[str, Callable[[int, DataFrame], DataFrame]] = {
        "als": model.factors.similar_items,
        "content": lambda n, only: model.content.catalog.neighbours(n, only=only),
    }
    raw_item_id = regexp_extract("url_path", SIMILAR_PATH_PATTERN, 1)
    status = (
        when(isnull("item_id") | (col("n") < 1), UNPROCESSABLE)
        .when(~col("model_type").isin(*search_by_model), BAD_REQUEST)
        .otherwise(OK)
    )
    parsed_calls = calls.filter(col("url_path").rlike(SIMILAR_PATH_PATTERN)).select(
        "call_id",
        when(raw_item_id.rlike(INTEGER_TEXT), raw_item_id.try_cast("bigint")).alias(
            "item_id"
        ),
        coalesce("model_type", lit(DEFAULT_SIMILARITY_MODEL)).alias("model_type"),
        coalesce("n", lit(DEFAULT_LENGTH)).alias("n"),
    )
    validated_calls = materialize(parsed_calls.withColumn("status_code", status))
    join_keys = ["model_type", "item_id", "status_code"]
    requested_lengths = materialize(
        validated_calls.filter(col("status_code") == OK)
        .select(*join_keys, "n")
        .distinct()
    )
    queries = requested_lengths.groupBy(join_keys).agg(F.max("n").alias("depth"))
    max_n = queries.agg(F.max("depth")).first()[0] or 1
    neighbours = union_by_name(
        search(max_n, queries.filter(col("model_type") == model_type)).withColumns(
            {"model_type": lit(model_type), "status_code": lit(OK)}
        )
        for model_type, search in search_by_model.items()
    )
    entry = struct(col("similar_id").alias("track_id"), "title", "artist", "score")
    top_neighbours = (
        with_titles(neighbours, catalog, "similar_id")
        .join(requested_lengths, join_keys)
        .filter("rank <= n")
    )
    neighbour_lists = top_neighbours.groupBy(*join_keys, "n").agg(
        collect_in_rank_order(entry).alias("entries")
    )
    similar_tracks = coalesce("entries", array()).alias("similar_tracks")
    return skew_join(validated_calls, neighbour_lists, [*join_keys, "n"]).select(
        *validated_calls.columns, similar_tracks
    )


def build_cold_start_responses(calls: DataFrame, items: DataFrame) -> DataFrame:
    """Return the top ``n`` tracks of the diversified ``genre`` chart for each cold-start call.

    ``items`` must include ``total_plays``. A track's score is its play count divided by the chart's
    maximum. Because ``n`` is unbounded, chart positions are assigned across partitions and only the
    requested entries are collected into arrays.
    """
    cold_start_calls = calls.filter(col("url_path") == COLD_START_ROUTE).select(
        "call_id",
        inline(array(chart_key(col("genre")))),
        greatest(coalesce("n", lit(DEFAULT_LENGTH)), lit(0)).alias("n"),
    )
    chart_limits = materialize(
        cold_start_calls.groupBy(CHART_KEYS).agg(F.max("n").alias("depth"))
    )
    candidates = skew_join(
        materialize(select_chart_candidates(items)), chart_limits, CHART_KEYS, "inner"
    )
    ranked = add_row_index(
        candidates, [*CHART_KEYS, *rank_order("total_plays")], "position"
    )
    chart_stats = ranked.groupBy(CHART_KEYS).agg(
        F.min("position").alias("first"), F.max("total_plays").alias("most_plays")
    )
    entry = struct(
        col("item_id").alias("track_id"),
        safe_divide("total_plays", "most_plays").alias("score"),
        lit("popularity").alias("model"),
        "total_plays",
    )
    top_items = skew_join(ranked, chart_stats, CHART_KEYS, "inner").filter(
        "position - first < depth"
    )
    charts = top_items.groupBy(CHART_KEYS).agg(
        collect_in_rank_order(entry, rank="position").alias("entries")
    )
    recommendations = coalesce(
        F.slice("entries", 1, least("n", size("entries"))), array()
    )
    return skew_join(cold_start_calls, charts, CHART_KEYS).select(
        "call_id", recommendations.alias("recommendations")
    )
