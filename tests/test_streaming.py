"""Test that streams match batch results regardless of micro-batching or mid-batch failures."""

import random
import re
from datetime import datetime, timedelta

import pytest
from playweave.streaming import (
    feedback,
    freshness,
    freshness_sql,
)
from tests.odd_tables import generate_edge_case_tables
from tests.support import Dataset, get_physical_plan, collect_tuples

STREAMED_TABLES = ("feedback_events", "recommend_requests", "request_log")
MIDNIGHT = datetime(2026, 1, 1)


def get_micro_batch(batch_index: int) -> dict[str, list[tuple]]:
    """Return every third row of each streamed table. Event times are unsorted, so many are late."""
    tables = generate_edge_case_tables()
    return {name: tables[name][batch_index::3] for name in STREAMED_TABLES}


@pytest.fixture
def arriving(tmp_path) -> Dataset:
    return Dataset.write(tmp_path, **generate_edge_case_tables() | get_micro_batch(0))


def test_counts_late_events_and_drops_late_duplicates(spark, tmp_path, output):
    def make_event(event_id, day_offset):
        return (
            event_id,
            1,
            event_id,
            180.0,
            None,
            None,
            MIDNIGHT + timedelta(days=day_offset),
        )

    data = Dataset(tmp_path)
    for batch in ([(1, 0), (2, 30)], [(2, 30), (3, 25)], [(1, 0), (3, 25), (4, 19)]):
        data.deliver(feedback_events=[make_event(*event_args) for event_args in batch])
        totals_df = feedback.stream_feedback_totals(spark, data.folder, output)
    assert dict(collect_tuples(totals_df.select("track_id", "total_plays"))) == {
        1: 1,
        2: 1,
        3: 1,
        4: 1,
    }


def test_single_user_batch_reads_one_history_bucket(
    spark, arriving, output, monkeypatch
):
    freshness.stream_refresh_lists(spark, arriving.folder, output)
    plans, original_of_users = [], freshness.of_users

    def of_users_spy(df, users):
        plans.append(get_physical_plan(df))
        return original_of_users(df, users)

    monkeypatch.setattr(freshness, "of_users", of_users_spy)
    arriving.deliver(feedback_events=[(10**6, 9, 55, 180.0, None, None, MIDNIGHT)])
    refreshed_df = freshness.stream_refresh_lists(spark, arriving.folder, output)
    arriving.assert_matches(refreshed_df, freshness_sql.STREAM_REFRESH_LISTS)
    assert re.search(r"PartitionFilters: \[[^]]*bucket#\d+ = \d+", *plans)
