"""Jobs that precompute and refresh recommendation lists and play totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    explode,
    lit,
    make_dt_interval,
    size,
)

from playweave.operators.plays import (
    extract_feedback_plays,
    compute_user_activity,
    compute_user_totals,
)
from playweave.operators.ranges import HistoryStore
from playweave.operators.ranking import rank_order, pack_lists, top_overall
from playweave.operators.serving import OK, answer_requests, signed_in, with_defaults
from playweave.operators.store import (
    ListStore,
    PlayTotals,
    assign_cache_tiers,
    content_lists_as_of,
    refresh_content_lists,
    traffic_by_cache_tier,
)
from playweave.plans.common import (
    to_track_columns,
    read_history,
    service_model,
    load_or_fit_content_model,
    build_training_cells,
)
from playweave.sources.inputs import read_table
from playweave.sources.schemas import (
    APP_USERS,
    FEEDBACK_EVENTS,
    LISTENING_HISTORY,
    RECOMMEND_REQUESTS,
)
from playweave.sources.scratch import materialize, resolve_output_folder


def warm_recommendation_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    users: int = 1000,
    n: int = 20,
    recall: float | None = None,
) -> DataFrame:
    """Precompute ensemble recommendations for the most active users, overwriting ``warm_lists``."""
    folder = resolve_output_folder(spark, output_dir)
    cells = build_training_cells(read_history(spark, data_dir))
    model = service_model(spark, data_dir, cells, folder, model_dir, recall)
    activity_order = rank_order("total_plays", ties="user_id")
    top_users = materialize(
        top_overall(
            compute_user_totals(cells), activity_order, users, rank="activity_rank"
        )
    )
    tiered_users = model.blend.assign(top_users)
    list_metadata = tiered_users.select(
        "user_id",
        lit("ensemble").alias("model_type"),
        "activity_rank",
        "total_plays",
        "tier",
    )
    lists = pack_lists(
        list_metadata,
        model.recommend(cells, n, tiered_users),
        "user_id",
        track_ids="item_id",
    )
    return _with_list_length(
        ListStore(spark, f"{folder}/warm_lists", newest=()).replace(lists)
    )


def recommendation_store_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    recall: float | None = None,
) -> DataFrame:
    """Upsert daily responses into ``answered_lists``, keeping the latest per model and user."""
    folder = resolve_output_folder(spark, output_dir)
    cells = build_training_cells(read_history(spark, data_dir))
    model = service_model(spark, data_dir, cells, folder, model_dir, recall)
    requests = signed_in(read_table(spark, data_dir, RECOMMEND_REQUESTS))
    responses = materialize(
        answer_requests(model, requests, cells)
        .filter(col("status_code") == OK)
        .select(
            "model_type",
            "user_id",
            "request_id",
            col("requested_at").alias("computed_at"),
            "n",
            col("recommendations.track_id").alias("track_ids"),
        )
        .sortWithinPartitions("computed_at")
    )

    store = ListStore(
        spark, f"{folder}/answered_lists", newest=("computed_at", "request_id")
    )
    computed_date = col("computed_at").cast("date")
    for (batch_date,) in sorted(responses.select(computed_date).distinct().collect()):
        store.put(responses.filter(computed_date == batch_date))
    return _with_list_length(
        store.read() if store.exists() else store.replace(responses)
    )


def refresh_stale_lists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, n: int = 20
) -> DataFrame:
    """Recompute only the lists in ``cached_lists`` that expired or were invalidated by a play.

    The latest request or event timestamp is used as the current time. A new store is initialized
    with each requesting user's content-based recommendations as of their latest request.
    """
    requests = read_table(spark, data_dir, RECOMMEND_REQUESTS)
    events = read_table(spark, data_dir, FEEDBACK_EVENTS)
    history = read_history(spark, data_dir)
    content_model = load_or_fit_content_model(spark, data_dir)
    plays = materialize(extract_feedback_plays(events))
    store = ListStore(spark, f"{resolve_output_folder(spark, output_dir)}/cached_lists")
    if not store.exists():
        last_request_time = F.max("requested_at").alias("computed_at")
        latest_requests = signed_in(requests).groupBy("user_id").agg(last_request_time)
        store.replace(
            content_lists_as_of(content_model, latest_requests, history, plays, n)
        )

    timestamps = requests.select("requested_at").union(events.select("received_at"))
    now = timestamps.agg(F.max("requested_at")).first()[0]
    cache_states = refresh_content_lists(store, content_model, history, plays, now, n)
    return cache_states.join(store.read(), "user_id").select(
        *cache_states.columns, "computed_at", "track_ids"
    )


def merge_feedback_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge new plays into the user-track totals in ``play_totals``, counting each event once."""
    store = PlayTotals(spark, f"{resolve_output_folder(spark, output_dir)}/play_totals")
    store.start_from(read_history(spark, data_dir))
    store.merge(read_table(spark, data_dir, FEEDBACK_EVENTS))
    return to_track_columns(store.totals.read())


def history_range_lookup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store_dir: str | None = None,
    lookups_path: str | None = None,
    days: int = 30,
) -> DataFrame:
    """Report listening activity for each request's user and liked tracks over the prior ``days``.

    Writes the history to ``clustered_history`` first, unless ``store_dir`` points to an existing
    store. If ``lookups_path`` is given, lookups are read from that Parquet table instead of derived
    from the requests; each row specifies ``side``, ``entity_id``, ``since`` and ``until``.
    """
    path = store_dir or f"{resolve_output_folder(spark, output_dir)}/clustered_history"
    store = HistoryStore(spark, path)
    if store_dir is None:
        store.replace(read_table(spark, data_dir, LISTENING_HISTORY))
    if lookups_path is not None:
        return store.activity(spark.read.parquet(lookups_path))

    requests = read_table(spark, data_dir, RECOMMEND_REQUESTS)
    until = col("requested_at")
    time_range = until - make_dt_interval(lit(days)), until
    liked_track_id = explode(array_distinct(array_compact("liked_track_ids")))
    user_lookups = signed_in(requests).select(
        "request_id", lit("user"), "user_id", *time_range
    )
    track_lookups = requests.select(
        "request_id", lit("track"), liked_track_id, *time_range
    )
    lookups = user_lookups.union(track_lookups).toDF(
        "request_id", "side", "entity_id", "since", "until"
    )
    return store.activity(lookups).drop("since", "until")


def cache_tier_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all users by play count and assign the most active to the hot and warm cache tiers."""
    accounts = read_table(spark, data_dir, APP_USERS)
    return assign_cache_tiers(
        compute_user_activity(read_history(spark, data_dir), accounts)
    )


def cache_tier_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each planned cache tier's share of requests, an upper bound on its hit rate."""
    requests = with_defaults(read_table(spark, data_dir, RECOMMEND_REQUESTS))
    return traffic_by_cache_tier(cache_tier_plan(spark, data_dir), requests)


def _with_list_length(lists: DataFrame) -> DataFrame:
    metadata_cols = [name for name in lists.columns if name != "track_ids"]
    return lists.select(
        *metadata_cols, size("track_ids").alias("list_length"), "track_ids"
    )
