"""A recommendation list store with an event-time TTL, enforced by timers instead of table scans."""

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, timestamp_micros, when
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from playweave.functions.times import MICROS_PER_SECOND, epoch_micros, from_epoch_micros
from playweave.operators.joins import union_by_name
from playweave.operators.plays import USER_ITEM_KEYS
from playweave.operators.ranking import pack_lists
from playweave.operators.serving import ANONYMOUS_USER_ID, signed_in
from playweave.operators.store import LIST_LIFETIME_SECONDS, StoredCells
from playweave.plans.common import read_history, load_or_fit_content_model
from playweave.sources.inputs import stream_table
from playweave.sources.schemas import RECOMMEND_REQUESTS
from playweave.sources.scratch import materialize, resolve_output_folder
from playweave.sources.tables import KeyedTable
from playweave.streaming.once import arriving_plays, run_plays

MICROS_PER_MILLISECOND = 1000
LIFETIME_MICROS = LIST_LIFETIME_SECONDS * MICROS_PER_SECOND
# Timer states, in increasing precedence. A request that arrives too late for a timer stays ASKED.
ASKED, RUNNING, FIRED = range(3)


def stream_expire_lists(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    n: int = 20,
) -> DataFrame:
    """Cache a user's content list in ``timed_lists`` for five minutes after their latest request.

    Until the list expires, each play by that user recomputes it. The current time is the maximum
    timestamp of any request or event, at millisecond precision. Returns one row per requesting
    user, whose ``state`` is 'fresh', with a list based on their full listening history, or
    'expired', with no list. Streaming state holds only running timers, and each batch looks up only
    the users with plays in it, so expiration never scans the store.
    """
    folder = resolve_output_folder(spark, output_dir)
    content_model = load_or_fit_content_model(spark, data_dir).prepared()
    interactions = StoredCells(spark, f"{folder}/timed_cells")
    store = KeyedTable(
        spark, f"{folder}/timed_lists", ["user_id"], ["requested_at"], "user_id"
    )
    if not interactions.exists():
        interactions.start_from(read_history(spark, data_dir))

    def update_lists(batch: DataFrame, label: str) -> None:
        plays = batch.dropna(subset=["event_id", *USER_ITEM_KEYS])
        updates = batch.dropna(subset="timer")
        interactions.add(plays, label)
        if store.exists():
            lists_to_refresh = store.read_keys(plays).where("state = 'fresh'")
            updates = union_by_name(
                [updates, lists_to_refresh.withColumn("timer", lit(RUNNING))]
            )
        latest = F.max(struct("requested_at", "timer"))
        state = (
            when(latest["timer"] == RUNNING, "fresh")
            .otherwise("expired")
            .alias("state")
        )
        users = updates.groupBy("user_id").agg(
            latest["requested_at"].alias("requested_at"), state
        )
        users = materialize(users)
        is_fresh = col("state") == "fresh"
        recommendations = content_model.recommend(
            interactions.of(users.where(is_fresh)), n
        )
        fresh_lists = pack_lists(
            users.where(is_fresh), recommendations, "user_id", track_ids="item_id"
        )
        store.upsert(union_by_name([fresh_lists, users.where(~is_fresh)]), label)

    requests = stream_table(spark, data_dir, RECOMMEND_REQUESTS, files_per_batch)
    plays = arriving_plays(spark, data_dir, files_per_batch)
    user_requests = signed_in(requests).select(
        "user_id", "requested_at", lit(ASKED).alias("timer")
    )
    events = union_by_name([user_requests, _build_timer_events(requests, plays), plays])
    run_plays(events, f"{folder}/checkpoints/expiry", update_lists, poll_seconds)
    return store.read()


def _build_timer_events(requests: DataFrame, plays: DataFrame) -> DataFrame:
    """Emit a row whenever a user's timer is set or fires, with the request time that started it.

    The watermark lags the deadlines by one TTL, so it equals the current event time, and Spark
    drops only requests whose list has already expired. Plays and anonymous requests only advance
    the watermark.
    """

    def get_latest_per_user(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            latest = pa.table(batch).group_by("user_id").aggregate([("micros", "max")])
            yield from latest.rename_columns(batch.column_names).to_batches()

    def update_timer(
        key: tuple[int], pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        timestamps = [
            int(pdf["micros"].max()) for pdf in pdf_iter if not state.hasTimedOut
        ]
        if key == (ANONYMOUS_USER_ID,):
            return
        latest_micros = max([*timestamps, *(state.getOption or ())])
        deadline_ms = (latest_micros + LIFETIME_MICROS) // MICROS_PER_MILLISECOND
        if deadline_ms > state.getCurrentWatermarkMs():
            state.update((latest_micros,))
            # A timeout fires only once the watermark is past it, so set it 1 ms early.
            state.setTimeoutTimestamp(max(deadline_ms - 1, 1))
        else:
            state.remove()
        timer_state = RUNNING if state.exists else FIRED
        yield pd.DataFrame(
            {"user_id": key, "micros": latest_micros, "timer": timer_state}
        )

    user_id = coalesce("user_id", lit(ANONYMOUS_USER_ID)).alias("user_id")
    event_times = union_by_name(
        [requests, plays.selectExpr("received_at AS requested_at")]
    )
    event_times = event_times.select(
        user_id, epoch_micros("requested_at").alias("micros")
    )
    timers = (
        event_times.mapInArrow(get_latest_per_user, "user_id bigint, micros bigint")
        .withColumn("deadline", timestamp_micros(col("micros") + LIFETIME_MICROS))
        .withWatermark("deadline", f"{LIST_LIFETIME_SECONDS} seconds")
        .groupBy("user_id")
        .applyInPandasWithState(
            update_timer,
            "user_id bigint, micros bigint, timer int",
            "micros bigint",
            "update",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
    return timers.select(
        "user_id", from_epoch_micros("micros").alias("requested_at"), "timer"
    )
