"""Tests for request serving and the stores that persist the results."""

import json
from datetime import date, datetime
from pathlib import Path

from pyspark.sql.functions import col, lit

from playweave.operators.arrivals import initialize_neighbour_lists
from playweave.operators.content import ContentModel
from playweave.plans import (
    content,
    content_sql,
    popularity,
    popularity_sql,
    serving,
    serving_sql,
    store,
    store_sql,
)
from playweave.sources.inputs import read_items
from playweave.sources.schemas import TRACKS
from playweave.sources.tables import Table
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    Dataset,
    assert_same_rows,
    stopped_before_commit,
    collect_tuples,
)

EARLY = datetime(2026, 1, 1)
LATE = datetime(2026, 1, 2)


def make_stored_lists_df(spark, *rows):
    schema = "model_type string, user_id bigint, computed_at timestamp_ntz, track_ids array<bigint>"
    return spark.createDataFrame(rows, schema)


def read_json_lines(spark, path: str) -> list[dict]:
    part_files = Path(Table(spark, path).current()).glob("part-*")
    return [
        json.loads(line)
        for part in part_files
        for line in part.read_bytes().splitlines()
    ]


def test_every_request_returns_recommendations_or_error(spark, data, model_dir, output):
    results_df = serving.serve_recommend_requests(spark, data.folder, output, model_dir)
    data.assert_matches(results_df, serving_sql.ANSWERS_FROM_FACTORS)

    actual = []
    for response in read_json_lines(spark, f"{output}/responses"):
        track_ids = [entry["track_id"] for entry in response["recommendations"]]
        actual.append(
            (response["request_id"], response["status_code"], len(track_ids), track_ids)
        )
    expected = data.rows(serving_sql.RESPONSES_FROM_FACTORS)
    assert_same_rows(actual, expected)
    rejected_df = (
        Table(spark, f"{output}/rejected_requests").read().dropna(subset="error")
    )
    expected_errors = [row[:2] for row in expected if row[1] != 200]
    assert_same_rows(
        collect_tuples(rejected_df.select("request_id", "status_code")), expected_errors
    )


def test_similar_track_requests_get_full_responses_from_saved_models(
    spark, data, model_dir, output
):
    results_df = serving.serve_similar_requests(spark, data.folder, output, model_dir)
    data.assert_matches(results_df, serving_sql.SIMILAR_ANSWERS_FROM_FACTORS)
    responses = read_json_lines(spark, f"{output}/similar_responses")
    assert len(responses) == results_df.select("call_id").distinct().count()
    fields = {
        tuple(entry) for response in responses for entry in response["similar_tracks"]
    }
    assert fields == {("track_id", "title", "artist", "score")}


def test_writes_response_for_every_cold_start_request(spark, data, output):
    results_df = serving.serve_cold_start_requests(spark, data.folder, output)
    responses = read_json_lines(spark, f"{output}/cold_start_responses")
    entries = [
        (response["call_id"], rank, entry["track_id"], entry["model"])
        for response in responses
        for rank, entry in enumerate(response["recommendations"], 1)
        if 0 <= entry["score"] <= 1
    ]
    expected_df = results_df.filter("rank > 0").selectExpr(
        "call_id", "rank", "track_id", "'popularity'"
    )
    assert_same_rows(entries, collect_tuples(expected_df))
    assert len(responses) == data.value(
        "SELECT count_if(url_path = '/cold-start') FROM browse_calls"
    )


def test_new_tracks_are_ingested_once_after_interrupted_commit(
    spark, data, output, monkeypatch
):
    model_dir = f"{output}/content_model"
    tracks_df = read_items(spark, data.folder, TRACKS)
    latest_date = data.value("SELECT max(created_at)::DATE FROM tracks")
    existing_df = tracks_df.filter(
        ~col("created_at").cast("date").eqNullSafe(latest_date)
    )
    initialize_neighbour_lists(existing_df, model_dir, f"{output}/neighbour_lists", 20)
    initial_model = ContentModel.load(spark, model_dir)
    with stopped_before_commit(monkeypatch, "content_model"):
        content.absorb_new_tracks(spark, data.folder, output)
    assert ContentModel.load(spark, model_dir).vectors.count() == existing_df.count()
    for _ in range(2):
        neighbours_df = content.absorb_new_tracks(spark, data.folder, output)
        data.assert_matches(neighbours_df, content_sql.ABSORB_NEW_TRACKS)
    assert neighbours_df.select("list_state").distinct().count() == 3
    assert ContentModel.load(spark, model_dir).scales == initial_model.scales
    served_df = content.content_similar_tracks(spark, data.folder, model_dir=model_dir)
    assert_same_rows(
        collect_tuples(served_df.drop("title", "artist")),
        collect_tuples(neighbours_df.drop("list_state")),
    )


def test_rewarming_store_overwrites_existing_lists(spark, data, model_dir, output):
    warmed_df = store.warm_recommendation_store(spark, data.folder, output, model_dir)
    data.assert_matches(warmed_df, store_sql.WARM_LISTS_FROM_FACTORS)
    rewarmed_df = store.warm_recommendation_store(
        spark, data.folder, output, model_dir, users=7
    )
    top_users_sql = (
        f"FROM ({store_sql.WARM_LISTS_FROM_FACTORS}) WHERE activity_rank <= 7"
    )
    data.assert_matches(rewarmed_df, top_users_sql)


def test_store_upsert_keeps_latest_response_per_key(spark, data, model_dir):
    stored_df = store.recommendation_store_upsert(
        spark, data.folder, model_dir=model_dir
    )
    data.assert_matches(stored_df, store_sql.ANSWERED_LISTS_FROM_FACTORS)


def test_second_refresh_at_same_timestamp_writes_no_rows(spark, data, output):
    first_df = store.refresh_stale_lists(spark, data.folder, output)
    second_df = store.refresh_stale_lists(spark, data.folder, output)
    assert_same_rows(
        collect_tuples(second_df),
        collect_tuples(first_df.withColumn("state", lit("fresh"))),
    )
    commits = Table(spark, f"{output}/cached_lists").commits()
    row_counts = [
        spark.read.schema("user_id bigint").parquet(c.folder).count() for c in commits
    ]
    assert row_counts == [
        first_df.count(),
        first_df.filter("state != 'fresh'").count(),
        0,
    ]


def test_feedback_merge_counts_each_event_once_across_retries(
    spark, tmp_path, output, monkeypatch
):
    tables = generate_edge_case_tables()
    events = tables["feedback_events"]
    data = Dataset.write(tmp_path, **tables | {"feedback_events": events[:400]})
    store.merge_feedback_totals(spark, data.folder, output)
    data.deliver(feedback_events=events[300:700])
    with stopped_before_commit(monkeypatch, "totals"):
        store.merge_feedback_totals(spark, data.folder, output)
    data.deliver(feedback_events=events[600:])
    for _ in range(2):
        merged_df = store.merge_feedback_totals(spark, data.folder, output)
        data.assert_matches(merged_df, store_sql.MERGE_FEEDBACK_TOTALS)


def test_popularity_backfill_overwrites_only_target_date(spark, tmp_path, output):
    data = Dataset.write(
        tmp_path, listening_history=generate_edge_case_tables()["listening_history"]
    )
    initial_rows = collect_tuples(
        popularity.daily_popularity_refresh(spark, data.folder, output)
    )
    day = date(2025, 3, 12)
    data.deliver(listening_history=[(0, 1, 55, 10_000, 1.0, datetime(2025, 3, 10))])
    refreshed_df = popularity.daily_popularity_refresh(
        spark, data.folder, output, play_date=day
    )
    rebuilt_rows = [
        row
        for row in data.rows(popularity_sql.DAILY_POPULARITY_REFRESH)
        if row[0] == day
    ]
    assert_same_rows(
        collect_tuples(refreshed_df),
        [row for row in initial_rows if row[0] != day] + rebuilt_rows,
    )
