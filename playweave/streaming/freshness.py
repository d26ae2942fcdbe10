"""Streaming jobs that refresh or invalidate stored recommendation lists as plays arrive."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    stack,
    struct,
    when,
    zeroifnull,
)

from playweave.functions.plays import normalize_play_count
from playweave.functions.times import MICROS_PER_SECOND, epoch_micros, seconds
from playweave.operators.content import ContentModel
from playweave.operators.joins import skew_join, union_by_name
from playweave.operators.plays import USER_ITEM_KEYS, of_users
from playweave.operators.ranking import pack_lists
from playweave.operators.serving import signed_in
from playweave.operators.store import LIST_LIFETIME_SECONDS
from playweave.plans.common import read_history, load_or_fit_content_model
from playweave.sources.inputs import stream_table
from playweave.sources.schemas import RECOMMEND_REQUESTS
from playweave.sources.scratch import materialize, resolve_output_folder
from playweave.sources.tables import KeyedTable, Table
from playweave.streaming.once import run_plays, stream_plays

SLOT_MICROS = LIST_LIFETIME_SECONDS * MICROS_PER_SECOND
USER_SLOT = ["user_id", "slot"]


def stream_refresh_lists(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    n: int = 20,
) -> DataFrame:
    """Maintain each user's content list in ``live_lists``, rescoring only users with new plays."""
    folder = resolve_output_folder(spark, output_dir)
    content = load_or_fit_content_model(spark, data_dir).prepared()
    play_counts = Table(spark, f"{folder}/played", USER_ITEM_KEYS, bucket_by="user_id")
    store = KeyedTable(spark, f"{folder}/live_lists", ["user_id"], bucket_by="user_id")

    def aggregate_plays(df: DataFrame) -> DataFrame:
        return df.groupBy(USER_ITEM_KEYS).agg(
            F.sum(normalize_play_count()).alias("total_plays")
        )

    if not store.exists():
        cells = play_counts.replace(aggregate_plays(read_history(spark, data_dir)))
        store.replace(_build_packed_lists(content, cells, n, refreshed=False))

    def rescore_users(plays: DataFrame, label: str) -> None:
        play_counts.append(aggregate_plays(plays), label)
        play_counts.compact()
        user_history = of_users(
            play_counts.read_near(plays), plays.select("user_id").distinct()
        )
        cells = materialize(
            user_history.groupBy(USER_ITEM_KEYS).agg(
                F.sum("total_plays").alias("total_plays")
            )
        )
        store.upsert(_build_packed_lists(content, cells, n, refreshed=True), label)

    plays = stream_plays(
        spark,
        data_dir,
        files_per_batch,
        USER_ITEM_KEYS,
        [*USER_ITEM_KEYS, "play_count"],
    )
    run_plays(plays, f"{folder}/checkpoints/refresh", rescore_users, poll_seconds)
    entries = store.read().select("*", posexplode("entries").alias("place", "entry"))
    return entries.select(
        "user_id", (col("place") + 1).alias("rank"), "entry.*", "refreshed"
    )


def stream_list_invalidation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Record in ``list_validity`` whether a play invalidated each request's list before it expired.

    Both streams are appended to an event log. Each batch evaluates its own requests and
    re-evaluates those affected by its plays, so an outcome is written immediately and updated if a
    play arrives late.
    """
    folder = resolve_output_folder(spark, output_dir)
    event_log = Table(spark, f"{folder}/traffic", ["slot"])
    outcomes = KeyedTable(spark, f"{folder}/list_validity", ["request_id"])

    def update_outcomes(batch: DataFrame, label: str) -> None:
        event_time = coalesce("requested_at", "received_at").alias("time")
        new_events = _with_time_slots(batch.select("user_id", event_time, "request_id"))
        event_log.append(new_events, label)
        event_log.compact()
        min_slot, max_slot = new_events.agg(
            F.min("slot") - 1, F.max("slot") + 1
        ).first()
        candidates = event_log.read().filter(
            col("slot").between(lit(min_slot), lit(max_slot))
        )
        requests = materialize(
            _filter_to_anchor_slots(
                new_events, -1, candidates.filter(isnotnull("request_id"))
            )
        )
        plays = _filter_to_anchor_slots(
            requests, 1, candidates.filter(isnull("request_id"))
        )
        outcomes.upsert(_compute_list_validity(requests, plays), label)

    requests = signed_in(
        stream_table(spark, data_dir, RECOMMEND_REQUESTS, files_per_batch)
    )
    plays = stream_plays(spark, data_dir, files_per_batch, USER_ITEM_KEYS, ["user_id"])
    events = union_by_name(
        [requests.select("user_id", "requested_at", "request_id"), plays]
    )
    run_plays(
        events, f"{folder}/checkpoints/invalidation", update_outcomes, poll_seconds
    )
    return outcomes.read()


def _build_packed_lists(
    content: ContentModel, cells: DataFrame, n: int, refreshed: bool
) -> DataFrame:
    """Build one row per user, so that even an empty list overwrites the previous one on upsert."""
    users = cells.select("user_id").distinct().withColumn("refreshed", lit(refreshed))
    entry = struct(col("item_id").alias("track_id"), "score")
    return pack_lists(users, content.recommend(cells, n), "user_id", entries=entry)


def _with_time_slots(events: DataFrame) -> DataFrame:
    """Add each event's ``slot``, a tumbling window one list TTL long, and its ``offset`` in it."""
    return (
        events.withColumn("micros", epoch_micros("time"))
        .withColumn("offset", pmod("micros", lit(SLOT_MICROS)))
        .withColumn("slot", expr(f"(micros - offset) div {SLOT_MICROS}"))
        .drop("micros")
    )


def _filter_to_anchor_slots(
    anchors: DataFrame, slot_delta: int, df: DataFrame
) -> DataFrame:
    """Keep rows of each anchor's user in the anchor's slot or the slot ``slot_delta`` from it."""
    slots = explode(array("slot", col("slot") + slot_delta)).alias("slot")
    return skew_join(
        df, anchors.select("user_id", slots).distinct(), USER_SLOT, "left_semi"
    )


def _compute_list_validity(requests: DataFrame, plays: DataFrame) -> DataFrame:
    """Count the plays within each request's TTL without a range join of requests and plays.

    A TTL spans the end of one slot and the start of the next. A backward running total through the
    slot covers the first part, and a forward one covers the second. Totals are computed within each
    second and then across the per-second sums, so a skewed user is partitioned by second, and the
    cost is proportional to the sum of their requests and plays rather than the product.
    """

    def expand_directions(df: DataFrame, slots_ahead: int) -> DataFrame:
        slot, offset = col("slot"), col("offset")
        backwards = (lit(False), slot, -offset)
        forwards = (lit(True), slot + slots_ahead, offset)
        stacked = stack(lit(2), *backwards, *forwards).alias(
            "forwards", "slot", "position"
        )
        return df.select("user_id", "request_id", "time", stacked)

    direction_keys = [*USER_SLOT, "forwards"]
    per_second_keys = [*direction_keys, "second"]
    timeline = union_by_name(
        [expand_directions(requests, 1), expand_directions(plays, 0)]
    )
    timeline = materialize(
        timeline.withColumn("second", floor(col("position") / MICROS_PER_SECOND))
    )
    play_time = when(isnull("request_id"), col("time"))
    frame_start = Window.unboundedPreceding
    preceding_window = (
        Window.partitionBy(direction_keys)
        .orderBy("second")
        .rowsBetween(frame_start, -1)
    )
    earlier_seconds = timeline.groupBy(per_second_keys).agg(
        zeroifnull(F.sum(count(play_time)).over(preceding_window)).alias(
            "earlier_plays"
        ),
        F.min(F.min(play_time)).over(preceding_window).alias("earlier_first"),
    )
    sort_cols = ["position", asc_nulls_last("request_id")]
    running_window = (
        Window.partitionBy(per_second_keys)
        .orderBy(sort_cols)
        .rowsBetween(frame_start, Window.currentRow)
    )
    within_second = timeline.withColumns(
        {
            "plays": count(play_time).over(running_window),
            "first_play": F.min(play_time).over(running_window),
        }
    )
    running_totals = {
        "plays": col("plays") + col("earlier_plays"),
        "first_play": least("first_play", "earlier_first"),
    }
    expires_at = col("time") + seconds(LIST_LIFETIME_SECONDS)
    return (
        within_second.dropna(subset="request_id")
        .join(earlier_seconds, per_second_keys)
        .withColumns(running_totals)
        .groupBy("request_id", "user_id", "time")
        .agg(F.sum("plays").alias("plays"), F.min("first_play").alias("first_play"))
        .select(
            "request_id",
            "user_id",
            "plays",
            when(col("plays") > 0, "invalidated").otherwise("expired").alias("outcome"),
            coalesce("first_play", expires_at).alias("valid_until"),
        )
    )
