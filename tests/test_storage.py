"""Tests for table storage, scratch space and reporting job outputs."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from playweave.plans import listeners, listeners_sql, monitoring
from playweave.sources import files, tables
from playweave.sources.scratch import ScratchTable, scratch_scope, get_shared_folder
from playweave.sources.tables import KeyedTable, Table, VersionedFolder
from tests.support import (
    configured,
    get_physical_plan,
    stopped_before_commit,
    collect_tuples,
)


def test_writes_are_atomic_and_idempotent_per_label(spark, output, monkeypatch):
    table = Table(spark, f"{output}/numbers")
    with pytest.raises(FileNotFoundError):
        table.read()
    snapshot_df = table.replace(spark.range(2))
    with stopped_before_commit(monkeypatch, "numbers"):
        table.append(spark.range(2, 4), "more")
    assert table.read().count() == 2
    table.append(spark.range(2, 4), "more")
    table.append(spark.range(2, 4), "more")
    assert sorted(collect_tuples(table.read())) == [(0,), (1,), (2,), (3,)]
    table.replace(spark.range(0))
    assert (table.read().count(), snapshot_df.count()) == (0, 2)


def test_upserts_replace_all_rows_for_key_and_survive_compaction(
    spark, output, monkeypatch
):
    monkeypatch.setattr(tables, "COMMITS_PER_MERGE", 3)
    table = KeyedTable(spark, output, ["key"])
    batches = [
        [(0, 1), (1, 1), (1, 2)],
        [(1, 3)],
        [(2, 4), (2, 5)],
        [(1, 6), (1, 7)],
        [(2, 8)],
    ]
    for batch_id, rows in [*enumerate(batches), (1, batches[1])]:
        table.upsert(
            spark.createDataFrame(rows, "key int, value int"), f"write-{batch_id}"
        )
    assert sorted(collect_tuples(table.read())) == [(0, 1), (1, 6), (1, 7), (2, 8)]
    assert len(table.live_commits()) == 3


def test_lookups_and_compaction_prune_unrelated_buckets(spark, output, monkeypatch):
    monkeypatch.setattr(tables, "COMMITS_PER_MERGE", 2)
    table = KeyedTable(spark, output, ["key"], bucket_by="key")
    table.replace(spark.range(0).selectExpr("id AS key", "0 AS value"))
    assert table.read().count() == 0
    table.replace(spark.range(200).selectExpr("id AS key", "0 AS value"))
    with configured(spark, {"spark.playweave.table.buckets": "5"}):
        for value, key in enumerate([1, 2, 3, 4, 7, 7], 1):
            table.upsert(spark.createDataFrame([(key, value)], "key bigint, value int"))
    assert [commit.merges for commit in table.live_commits()] == [0, 2, 1]
    assert len(list(Path(table.current()).glob("bucket=*"))) == 1
    assert dict(collect_tuples(table.read().filter("value > 0"))) == {
        1: 1,
        2: 2,
        3: 3,
        4: 4,
        7: 6,
    }

    keys_df = spark.createDataFrame([(7,)], "key int")
    assert collect_tuples(table.read_keys(keys_df)) == [(7, 6)]
    for df in (table.read_keys(keys_df), table.read_near(keys_df)):
        assert re.search(
            r"PartitionFilters: \[[^]]*bucket#\d+ = \d+", get_physical_plan(df)
        )
    assert table.read_near(keys_df).count() < 30


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    unscoped = ScratchTable(spark.range(1))
    with scratch_scope():
        scoped = ScratchTable(spark.range(3))
        assert scoped.rows.count() == 3 and scoped.path.startswith(
            get_shared_folder(spark)
        )
    assert files.exists(spark, unscoped.path) and not files.exists(spark, scoped.path)


def test_managed_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        files.ManagedFolder(spark, str(tmp_path))


def test_shared_folder_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_metrics_page_has_one_line_per_counter(spark, data, output):
    counters = monitoring.export_service_metrics(spark, data.folder, output).first()
    metrics_path = Path(
        VersionedFolder(spark, f"{output}/metrics_page").current(), "metrics.txt"
    )
    assert dict(line.split() for line in metrics_path.read_text().splitlines()) == {
        "cache_hit_rate": f"{counters.hit_rate:.4f}",
        "cache_hot_hits_total": str(counters.hot_hits),
        "cache_warm_hits_total": str(counters.warm_hits),
        "cache_misses_total": str(counters.misses),
    }


def test_slow_requests_are_written_with_url_path(spark, data, output):
    monitoring.latency_report(spark, data.folder, output)
    data.assert_matches(
        Table(spark, f"{output}/slow_requests").read(),
        """SELECT log_id, logged_at, url_path, duration_ms FROM request_log
        WHERE isfinite(duration_ms) AND duration_ms > 100""",
    )


def test_stored_profiles_include_genre_counts_and_most_played_songs(
    spark, data, output
):
    listeners.listener_profile_report(spark, data.folder, output)
    profiles_df = Table(spark, f"{output}/listener_profiles").read()
    genres_df = profiles_df.selectExpr(
        "user_id", "explode(genre_counts) AS (genre, rows)"
    )
    genres_df = genres_df.selectExpr("user_id", "genre", "bigint(rows) AS history_rows")
    data.assert_matches(genres_df, listeners_sql.GENRE_DISTRIBUTION)
    songs_df = profiles_df.selectExpr("user_id", "posexplode(most_played)")
    songs_df = songs_df.selectExpr("user_id", "pos + 1 AS rank", "col.*")
    data.assert_matches(songs_df, listeners_sql.MOST_PLAYED_SONGS)
