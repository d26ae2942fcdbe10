"""Streaming jobs that ingest plays and maintain running totals and trending charts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    isnotnull,
    isnull,
    lit,
    timestamp_micros,
    unix_date,
    when,
)

from playweave.functions.plays import listen_confidence
from playweave.functions.times import MICROS_PER_DAY
from playweave.operators.blend import SERVICE_BLEND
from playweave.operators.joins import skew_join, union_by_name
from playweave.operators.plays import (
    USER_ITEM_KEYS,
    to_history_rows,
    compute_user_activity,
)
from playweave.operators.ranking import rank_order, top_per_group
from playweave.plans.common import to_track_columns, read_history
from playweave.sources.inputs import read_items, read_table, stream_table
from playweave.sources.schemas import APP_USERS, FEEDBACK_EVENTS, TRACKS
from playweave.sources.scratch import materialize, resolve_output_folder
from playweave.sources.tables import KeyedTable, Table, AggregateTable
from playweave.streaming.once import (
    HISTORY_COLUMNS,
    EventLedger,
    arriving_plays,
    first_arrivals,
    run_plays,
    stream_plays,
)
from playweave.streaming.runner import run_stream

ARRIVAL_ORDER = ["received_at", "event_id"]
DAY_AND_TRACK = ["play_date", "track_id"]
PLAY_TOTALS = {
    "total_plays": F.sum,
    "confidence": F.sum,
    "first_played": F.min,
    "last_played": F.max,
}


def stream_feedback_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Write deduplicated plays to ``new_history``, or to ``rejected_events`` for invalid IDs."""
    folder = resolve_output_folder(spark, output_dir)
    accepted_table = Table(spark, f"{folder}/new_history")
    rejected_table = Table(spark, f"{folder}/rejected_events")
    users = read_table(spark, data_dir, APP_USERS).selectExpr(
        "user_id", "true AS known_user"
    )
    tracks = read_items(spark, data_dir, TRACKS).selectExpr(
        "item_id", "true AS known_track"
    )
    status = (
        when(isnull("user_id"), "no_user")
        .when(isnull("item_id"), "no_track")
        .when(isnull("known_user"), "unknown_user")
        .when(isnull("known_track"), "unknown_track")
        .otherwise("accepted")
    )
    columns = ["event_id", status.alias("status"), *HISTORY_COLUMNS]

    def ingest_batch(plays: DataFrame, label: str) -> None:
        joined = skew_join(
            skew_join(plays, users, "user_id"), tracks, "item_id", costly=True
        )
        validated = materialize(to_track_columns(joined.select(columns)))
        accepted_table.append(validated.filter("status = 'accepted'"), label)
        rejected_table.append(validated.filter("status != 'accepted'"), label)

    plays = stream_plays(spark, data_dir, files_per_batch)
    run_plays(plays, f"{folder}/checkpoints/ingest", ingest_batch, poll_seconds)
    return union_by_name([accepted_table.read(), rejected_table.read()])


def stream_feedback_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Aggregate plays into running totals per user and track in ``feedback_totals``.

    Each batch appends its partial aggregates, so streaming state holds only recent event IDs.
    """
    folder = resolve_output_folder(spark, output_dir)
    keys = ["user_id", "track_id"]
    totals_table = AggregateTable(
        spark, f"{folder}/feedback_totals", keys, PLAY_TOTALS, bucket_by="user_id"
    )
    values = col("play_count"), listen_confidence(), col("played_at"), col("played_at")

    def update_totals(plays: DataFrame, label: str) -> None:
        totals_table.add(
            to_track_columns(plays).withColumns(dict(zip(PLAY_TOTALS, values))), label
        )

    plays = stream_plays(spark, data_dir, files_per_batch, USER_ITEM_KEYS)
    run_plays(plays, f"{folder}/checkpoints/totals", update_totals, poll_seconds)
    return totals_table.read()


def stream_trending_daily(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    n: int = 100,
    open_days: int = 2,
) -> DataFrame:
    """Maintain daily play counts in ``daily_plays`` and each day's top tracks in ``trending``.

    Only the latest ``open_days`` are aggregated in the state store. The event IDs and counts of
    older days are evicted, and ``daily_plays`` retains their final counts. Plays that arrive after
    eviction, or whose device clock is a day ahead, are counted in ``play_corrections``, and the
    charts use the sum of both tables. Counts only increase, so a day's new top tracks must come
    from its previous top tracks or the tracks just played, and no day needs a full re-ranking.
    """
    folder = resolve_output_folder(spark, output_dir)
    counts = KeyedTable(spark, f"{folder}/daily_plays", DAY_AND_TRACK)
    corrections = AggregateTable(
        spark, f"{folder}/play_corrections", DAY_AND_TRACK, {"plays": F.sum}
    )
    charts = KeyedTable(spark, f"{folder}/trending", ["play_date"])
    checkpoint = f"{folder}/checkpoints/trending"
    ledger = EventLedger(spark, checkpoint)

    def update_charts(batch: DataFrame, label: str) -> None:
        aggregated = batch.filter(isnotnull("plays"))
        open_windows = aggregated.selectExpr("clock", "true AS on_time").distinct()
        raw_plays = skew_join(batch.filter(isnull("plays")), open_windows, "clock")
        late_plays = _with_play_date(
            ledger.admit(raw_plays, label).filter(isnull("on_time"))
        )
        corrections.add(to_track_columns(late_plays).withColumn("plays", lit(1)), label)
        changed = aggregated.select(*DAY_AND_TRACK, "plays")
        counts.upsert(changed, label)

        corrected = corrections.read_commit(label)
        on_time_counts = union_by_name(
            [changed, _read_stored_counts(corrected, counts)]
        ).distinct()
        late_counts = _read_stored_counts(
            union_by_name([changed, corrected]), corrections
        )
        totals = (
            union_by_name([on_time_counts, late_counts])
            .groupBy(DAY_AND_TRACK)
            .agg(F.sum("plays").alias("plays"))
        )
        if charts.exists():
            totals = union_by_name(
                [totals, charts.read_keys(union_by_name([changed, corrected]))]
            )
        candidates = totals.groupBy(DAY_AND_TRACK).agg(F.max("plays").alias("plays"))
        top_tracks = top_per_group(
            candidates, ["play_date"], rank_order("plays", ties="track_id"), n
        )
        charts.upsert(
            top_tracks.select("play_date", "rank", "track_id", "plays"), label
        )

    plays = arriving_plays(
        spark, data_dir, files_per_batch, ["item_id"], ["item_id", "played_at"]
    )
    # All plays of a day share one event time, so the day's state is evicted at once. Future-dated
    # plays are excluded so that a skewed device clock cannot advance the watermark.
    midnight = timestamp_micros(unix_date("play_date") * lit(MICROS_PER_DAY))
    is_valid_date = col("play_date") <= col("received_at").cast("date")
    plays = _with_play_date(plays).withColumn("clock", when(is_valid_date, midnight))
    valid_plays = plays.filter(is_valid_date).select(
        "event_id", "clock", "play_date", "item_id"
    )
    daily_groups = to_track_columns(
        first_arrivals(valid_plays, f"{open_days} days")
    ).groupBy("clock", *DAY_AND_TRACK)
    plays_and_counts = union_by_name(
        [plays, daily_groups.agg(count("*").alias("plays"))]
    )
    run_stream(plays_and_counts, checkpoint, update_charts, poll_seconds)
    return charts.read()


def stream_tier_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Record the plays that promote a user to the next activity tier in ``tier_changes``.

    Only a user's earliest plays, up to the top tier's threshold, affect the result, so only those
    are stored. This bounds per-user state, handles duplicates, and lets a late play correct an
    earlier result.
    """
    folder = resolve_output_folder(spark, output_dir)
    starting_counts = Table(
        spark, f"{folder}/starting_counts", ["user_id"], bucket_by="user_id"
    )
    earliest_plays = KeyedTable(
        spark, f"{folder}/earliest_plays", ["user_id"], bucket_by="user_id"
    )
    tier_changes = KeyedTable(spark, f"{folder}/tier_changes", ["user_id"])
    if not starting_counts.exists():
        starting_counts.replace(
            compute_user_activity(read_history(spark, data_dir)).drop("total_plays")
        )
    thresholds = [tier.min_rows for tier in SERVICE_BLEND.tiers[1:]]
    running_count = col("history_rows") + col("rank")

    def detect_tier_changes(events: DataFrame, label: str) -> None:
        joined = skew_join(events, starting_counts.read_near(events), "user_id")
        plays = joined.fillna(0, "history_rows").filter(
            col("history_rows") < thresholds[-1]
        )
        if earliest_plays.exists():
            plays = plays.unionByName(earliest_plays.read_keys(events).drop("rank"))
        ranked = top_per_group(
            plays.distinct(), ["user_id"], ARRIVAL_ORDER, thresholds[-1]
        )
        earliest_plays.upsert(ranked.filter(running_count <= thresholds[-1]), label)
        threshold_plays = earliest_plays.read_commit(label).filter(
            running_count.isin(thresholds)
        )
        promotions = SERVICE_BLEND.assign(threshold_plays, running_count).select(
            "user_id",
            col("tier").alias("new_tier"),
            "history_rows",
            "event_id",
            "received_at",
        )
        tier_changes.upsert(promotions, label)

    plays = to_history_rows(
        stream_table(spark, data_dir, FEEDBACK_EVENTS, files_per_batch)
    )
    events = plays.dropna(subset=USER_ITEM_KEYS).select(
        "user_id", "event_id", "received_at"
    )
    run_stream(events, f"{folder}/checkpoints/tiers", detect_tier_changes, poll_seconds)
    return tier_changes.read()


def _with_play_date(plays: DataFrame) -> DataFrame:
    return plays.withColumn("play_date", col("played_at").cast("date"))


def _read_stored_counts(keys_df: DataFrame, table: Table) -> DataFrame:
    """Read counts for the given days and tracks, using a date range filter to skip files."""
    epoch_day = unix_date("play_date")
    day_range = keys_df.agg(F.min(epoch_day), F.max(epoch_day)).first()
    is_in_range = col("play_date").between(
        *(date_from_unix_date(lit(bound)) for bound in day_range)
    )
    return (
        table.read()
        .filter(is_in_range)
        .join(keys_df.select(DAY_AND_TRACK), DAY_AND_TRACK, "left_semi")
    )
