"""Tests that streaming state is evicted over time and late rows are still counted exactly once."""

from datetime import date, datetime, timedelta

from playweave.sources.tables import KeyedTable, Table
from playweave.streaming import expiry, expiry_sql, feedback, feedback_sql
from tests.odd_tables import generate_edge_case_tables
from tests.support import Dataset, stopped_before_commit, collect_tuples

MIDNIGHT = datetime(2026, 1, 1)


def make_event(
    event_id: int, received_day: float, played_day: float | None = None, user: int = 9
) -> tuple:
    played_at = None if played_day is None else MIDNIGHT + timedelta(days=played_day)
    return (
        event_id,
        user,
        event_id % 3,
        180.0,
        None,
        played_at,
        MIDNIGHT + timedelta(days=received_day),
    )


def read_state_keys(spark, checkpoint_dir: str, operator_id: int = 0) -> list:
    state_df = (
        spark.read.format("statestore")
        .option("operatorId", operator_id)
        .load(checkpoint_dir)
    )
    return [row.key for row in state_df.collect()]


def test_evicts_closed_days_from_state_and_writes_corrections(spark, tmp_path, output):
    data = Dataset(tmp_path)
    for days in ((0, 1, 2), (3, 4, 5)):
        data.deliver(
            feedback_events=[
                make_event(100 * day + n, day) for day in days for n in range(7)
            ]
        )
    late = make_event(9000, 5, 0.5)
    future = make_event(9001, 5, 400)
    on_time = make_event(9002, 5, 4.5)
    data.deliver(
        feedback_events=[late, future, on_time, make_event(100, 1), make_event(500, 5)]
    )
    data.deliver(feedback_events=[late, future, on_time, make_event(9003, 5, 0.7)])
    trending_df = feedback.stream_trending_daily(
        spark, data.folder, output, files_per_batch=1
    )

    data.assert_matches(trending_df, feedback_sql.STREAM_TRENDING_DAILY)
    corrections_df = Table(spark, f"{output}/play_corrections").read()
    expected = [(date(2026, 1, 1), 0, 1)] * 2 + [(date(2027, 2, 5), 1, 1)]
    assert sorted(collect_tuples(corrections_df)) == expected
    count_keys, dedup_keys = (
        read_state_keys(spark, f"{output}/checkpoints/trending", n) for n in range(2)
    )
    assert {key.play_date.day for key in count_keys} == {5, 6} and len(dedup_keys) == 15


def test_timers_expire_lists_across_restarts_without_full_scan(
    spark, tmp_path, output, monkeypatch
):
    def run_expiry(request_times: list[tuple], events: list[tuple] = ()) -> set[int]:
        requests = [
            (0, MIDNIGHT + timedelta(seconds=offset), user)
            for user, offset in request_times
        ]
        data.deliver(recommend_requests=requests, feedback_events=list(events))
        scans.clear()
        store_df = expiry.stream_expire_lists(spark, data.folder, output)
        assert len(scans) == 1, "only the returned result reads the whole store"
        data.assert_matches(store_df, expiry_sql.STREAM_EXPIRE_LISTS)
        return {
            user
            for (user,) in collect_tuples(
                store_df.filter("state = 'fresh'").select("user_id")
            )
        }

    scans = []
    original_read = KeyedTable.read
    tables = generate_edge_case_tables()
    large_id = 2**62 + 1
    monkeypatch.setattr(
        KeyedTable, "read", lambda table: scans.append(table) or original_read(table)
    )
    data = Dataset(tmp_path)
    data.deliver(tracks=tables["tracks"], listening_history=tables["listening_history"])

    assert run_expiry(
        [(9, 0), (large_id, 0), (555, 100), (10, -300), (None, 299.999)]
    ) == {9, large_id, 555}
    with stopped_before_commit(monkeypatch, "timed_lists"):
        run_expiry(
            [(9, 200), (11, -5000), (555, -5000)],
            [make_event(1, 300 / 86_400, user=555)],
        )
    assert run_expiry([(12, 0)], [make_event(2, -9)]) == {9, 555}
    assert {
        key.user_id for key in read_state_keys(spark, f"{output}/checkpoints/expiry")
    } == {9, 555}
    assert run_expiry([(0, 500)]) == set()
