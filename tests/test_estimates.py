"""Sketches and random samples stay within their error bounds and are reproducible."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime

from playweave.plans import (
    listeners,
    listeners_sql,
    matrix,
    matrix_sql,
    monitoring,
    monitoring_sql,
    popularity,
    popularity_sql,
)
from tests.odd_tables import generate_edge_case_tables
from tests.support import Dataset, assert_same_rows, collect_tuples


def create_long_tail_dataset(folder) -> Dataset:
    """Write the edge-case history plus far more distinct tracks and pairs than a sketch can hold."""
    rng = random.Random(5)
    played_at = datetime(2025, 7, 1)
    rows = [
        (-i, rng.randrange(40_000), int(60_000 * rng.random() ** 4), 2, None, played_at)
        for i in range(120_000)
    ]
    return Dataset.write(
        folder,
        listening_history=generate_edge_case_tables()["listening_history"] + rows,
    )


def test_approx_matrix_stats_are_within_five_percent_and_ignore_duplicates(
    spark, tmp_path
):
    data = create_long_tail_dataset(tmp_path)
    estimates = sorted(collect_tuples(matrix.approx_matrix_stats(spark, data.folder)))
    exact = sorted(data.rows(matrix_sql.EXACT_MATRIX_SIZES_BY_PERIOD))
    assert [row[:2] for row in estimates] == [row[:2] for row in exact]
    for (_, _, users, tracks, cells, density), (_, _, *counts) in zip(estimates, exact):
        assert density == cells / (users * tracks)
        for estimate, count in zip((users, tracks, cells), counts):
            assert abs(estimate - count) <= max(2, 0.05 * count)

    data.deliver(listening_history=data.rows("FROM listening_history LIMIT 50000"))
    with_duplicates = sorted(
        collect_tuples(matrix.approx_matrix_stats(spark, data.folder))
    )
    assert [row[2:] for row in with_duplicates] == [row[2:] for row in estimates]


def test_approx_popular_tracks_finds_heavy_hitters_within_error_bound(spark, tmp_path):
    data = create_long_tail_dataset(tmp_path)
    totals = dict(data.rows(popularity_sql.EXACT_TRACK_TOTALS))
    tolerance = 0.0001 * sum(totals.values())
    top_tracks = sorted(
        collect_tuples(popularity.approx_popular_tracks(spark, data.folder))
    )
    assert [row[0] for row in top_tracks] == list(range(1, 101))
    assert top_tracks == sorted(top_tracks, key=lambda row: (-row[2], row[1]))
    assert {row[3] for row in top_tracks} == {sum(totals.values())}
    assert all(
        abs(estimate - totals[track]) <= tolerance
        for _, track, estimate, _ in top_tracks
    )
    min_top_plays = min(totals.pop(track) for _, track, _, _ in top_tracks)
    assert max(totals.values()) - min_top_plays <= 2 * tolerance


def test_low_cardinality_track_counts_are_exact_and_preserve_full_ids(spark, odd):
    top_tracks_df = popularity.approx_popular_tracks(spark, odd.folder, n=500)
    exact = odd.rows(
        f"FROM ({popularity_sql.EXACT_TRACK_TOTALS}) WHERE total_plays > 0"
    )
    assert_same_rows(
        collect_tuples(top_tracks_df.select("track_id", "estimated_plays")), exact
    )


def test_approx_latency_percentiles_are_observed_values_within_rank_error(spark, data):
    exact = {
        row[:2]: row[2] for row in data.rows(monitoring_sql.SORTED_DAILY_DURATIONS)
    }
    estimates = collect_tuples(
        monitoring.approx_latency_percentiles(spark, data.folder)
    )
    assert sorted(row[:2] for row in estimates) == sorted(exact)
    for day, route, count, *values in estimates:
        durations = exact[day, route]
        tolerance = 0.001 * count + 1
        assert count == len(durations) and values == sorted(values)
        for quantile, value in zip((0.5, 0.95, 0.99), values):
            min_rank = bisect_left(durations, value) + 1
            max_rank = bisect_right(durations, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_random_split_holds_out_about_twenty_percent_per_user_and_song(spark, data):
    split_df = matrix.random_split(spark, data.folder)
    data.assert_matches(
        split_df.drop("split"),
        f"SELECT user_id, song_id, total_plays FROM ({matrix_sql.LEAVE_NEWEST_OUT_SPLIT})",
    )
    labels_by_group = defaultdict(list)
    for user, song, _, label in collect_tuples(split_df):
        for group in ("all", ("user", user), ("song", song)):
            labels_by_group[group].append(label)
    for labels in labels_by_group.values():
        assert (
            abs(labels.count("test") - 0.2 * len(labels))
            <= 2.5 * len(labels) ** 0.5 + 3
        )


def test_candidates_are_sampled_uniformly_without_replacement(spark, tmp_path):
    tables = generate_edge_case_tables()
    listener_rows = [
        (f"{row[0]}/{copy}", *row[1:])
        for row in tables["listeners"]
        for copy in range(100)
    ]
    data = Dataset.write(tmp_path, listeners=listener_rows, songs=tables["songs"])
    candidates = defaultdict(set)
    samples = defaultdict(dict)
    for user, song, _ in data.rows(listeners_sql.PREFERENCE_CANDIDATES):
        candidates[user].add(song)
    for user, rank, count, song in collect_tuples(
        listeners.sample_candidates(spark, data.folder, n=12)
    ):
        assert count == len(candidates[user]) and song in candidates[user]
        assert samples[user].setdefault(song, rank) == rank

    expected = Counter()
    for user, songs in candidates.items():
        assert sorted(samples[user].values()) == list(range(1, min(12, len(songs)) + 1))
        expected.update(dict.fromkeys(songs, len(samples[user]) / len(songs)))
    observed = Counter(song for songs in samples.values() for song in songs)
    assert all(
        abs(observed[song] - mean) <= 4 * mean**0.5 for song, mean in expected.items()
    )


def test_random_jobs_depend_on_seed_but_not_row_order(spark, odd, tmp_path):
    reversed_data = Dataset.write(
        tmp_path,
        **{name: rows[::-1] for name, rows in generate_edge_case_tables().items()},
    )
    for job in (matrix.random_split, listeners.sample_candidates):
        baseline = sorted(collect_tuples(job(spark, odd.folder)))
        assert baseline == sorted(collect_tuples(job(spark, reversed_data.folder)))
        assert baseline != sorted(collect_tuples(job(spark, odd.folder, seed=1)))
