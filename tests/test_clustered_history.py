"""A single clustered history table returns exact lookup results while scanning few rows."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, expr, lit

from playweave.functions.times import from_epoch_micros
from playweave.operators.ranges import HistoryStore, InteractionStore
from playweave.plans import store, store_sql
from playweave.sources import clustered
from tests.support import (
    assert_same_rows,
    configured,
    stopped_before_commit,
    collect_tuples,
)

ROWS, DAY = 200_000, timedelta(days=1)
EPOCH = datetime(1970, 1, 1)
LOOKUP_SCHEMA = (
    "side string, entity_id bigint, since timestamp_ntz, until timestamp_ntz"
)


def count_scanned_rows(df) -> int:
    """Run the query and return the file scan's output row count, before Spark applies filters."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


@pytest.fixture(scope="module")
def history(spark):
    """Generate one year of synthetic listening history, with 10% of rows skewed to track 0."""
    return spark.range(ROWS).select(
        expr("pmod(xxhash64(id, 1), 20000) * 1000003 AS user_id"),
        expr("if(id % 10 = 0, 0, pmod(xxhash64(id, 2), 20000)) AS track_id"),
        lit(2).alias("play_count"),
        from_epoch_micros(expr("pmod(xxhash64(id, 3), 365 * 86400000000)")).alias(
            "played_at"
        ),
    )


@pytest.fixture(scope="module")
def stored(spark, history, tmp_path_factory) -> HistoryStore:
    clustered_history = HistoryStore(spark, str(tmp_path_factory.mktemp("store")))
    with configured(spark, {"spark.playweave.table.rowsPerCell": "4000"}):
        clustered_history.replace(history)
    return clustered_history


@pytest.mark.parametrize(
    "side, entity, days, share",
    [
        ("user", 1000003 * 77, 365, 0.2),
        ("track", 4321, 365, 0.2),
        ("track", 0, 365, 0.3),
        ("track", 0, 30, 0.08),
        ("user", 1000003 * 77, 30, 0.05),
        ("user", 1000003 * 77 + 1, 365, 0.02),
    ],
    ids=["user", "track", "hit", "hit in a month", "user in a month", "stranger"],
)
def test_lookup_scans_small_fraction_of_rows(
    spark, history, stored, side, entity, days, share
):
    lookups = spark.createDataFrame(
        [(side, entity, EPOCH, EPOCH + days * DAY)], LOOKUP_SCHEMA
    )
    pruned_df = stored.rows_around(lookups, side)
    predicate = (
        f"{side}_id = {entity} AND played_at < TIMESTAMP_NTZ '{EPOCH + days * DAY}'"
    )
    assert pruned_df.filter(predicate).count() == history.filter(predicate).count()
    assert count_scanned_rows(pruned_df) <= share * ROWS


def test_store_preserves_all_rows_and_handles_edge_case_lookups(
    spark, history, stored, tmp_path
):
    assert (
        stored.table.read().count() == ROWS
        and history.exceptAll(stored.table.read()).isEmpty()
    )
    times = sorted(
        time
        for (time,) in collect_tuples(
            history.filter("track_id = 0").select("played_at")
        )
    )
    valid_lookups = [("track", 0, times[5], times[9])] * 2
    invalid_lookups = [
        ("track", 0, times[9], times[5]),
        ("album", 0, times[0], times[9]),
        (None,) * 4,
    ]
    spark.createDataFrame(valid_lookups + invalid_lookups, LOOKUP_SCHEMA).write.parquet(
        str(tmp_path / "lookups")
    )
    result_df = store.history_range_lookup(
        spark, "", store_dir=stored.table.path, lookups_path=str(tmp_path / "lookups")
    )
    expected = [(*row, 4, 8, times[8]) for row in valid_lookups] + [
        (*row, 0, 0, None) for row in invalid_lookups
    ]
    assert_same_rows(collect_tuples(result_df), expected)


def test_no_data_loss_with_small_cells_unlisted_ids_or_interrupted_write(
    spark, data, output, monkeypatch, large_data_paths
):
    monkeypatch.setattr(clustered, "MAX_LISTED_VALUES", 3)
    with configured(spark, {"spark.playweave.table.rowsPerCell": "50"}):
        result_df = store.history_range_lookup(spark, data.folder, output)
    with stopped_before_commit(monkeypatch, "clustered_history"):
        store.history_range_lookup(spark, data.folder, output)
    data.assert_matches(result_df, store_sql.HISTORY_RANGE_LOOKUP)
    stored_df = HistoryStore(spark, f"{output}/clustered_history").table.read()
    data.assert_matches(stored_df, "FROM listening_history")


@pytest.fixture(scope="module")
def interactions(history):
    """Return the listening history as interactions with string IDs."""
    return history.selectExpr(
        "'é' || user_id AS user_id",
        "'s' || track_id AS song_id",
        "played_at AS last_played",
    )


@pytest.fixture(scope="module")
def by_text(spark, interactions, tmp_path_factory) -> InteractionStore:
    clustered_interactions = InteractionStore(
        spark, str(tmp_path_factory.mktemp("store"))
    )
    with configured(spark, {"spark.playweave.table.rowsPerCell": "4000"}):
        clustered_interactions.replace(interactions)
    return clustered_interactions


@pytest.mark.parametrize(
    "column, value, days, share",
    [
        ("user_id", f"é{1000003 * 77}", None, 0.2),
        ("song_id", "s4321", None, 0.2),
        ("song_id", "s0", 30, 0.1),
        ("user_id", f"é{1000003 * 77}", 30, 0.05),
        ("user_id", f"É{1000003 * 77}", None, 0.02),
    ],
    ids=["listener", "song", "hit in a month", "listener in a month", "stranger"],
)
def test_string_key_lookup_scans_small_fraction_of_rows(
    spark, interactions, by_text, column, value, days, share
):
    keys_df = spark.createDataFrame([(value,)], f"{column} string")
    period = None
    expected = interactions.filter(col(column) == value)
    if days:
        period = (EPOCH, EPOCH + days * DAY)
        expected = expected.filter(f"last_played < TIMESTAMP_NTZ '{period[1]}'")
    assert_same_rows(
        collect_tuples(by_text.rows_of(keys_df, period)), collect_tuples(expected)
    )
    assert count_scanned_rows(by_text.rows_around(keys_df, period)) <= share * ROWS


def test_string_key_lookup_preserves_duplicates_and_distinguishes_null_from_empty(
    spark, output
):
    def lookup_rows(
        keys: list[tuple], key_schema: str, period: tuple | None = None
    ) -> list[tuple]:
        return collect_tuples(
            interaction_store.rows_of(spark.createDataFrame(keys, key_schema), period)
        )

    id_schema = "user_id string, song_id string"
    interaction_store = InteractionStore(spark, output)
    rows = [("", "a", EPOCH)] * 2 + [
        ("", "A", EPOCH + DAY),
        ("b", "a", None),
        (None, "a", EPOCH),
    ]
    interaction_store.replace(
        spark.createDataFrame(rows, f"{id_schema}, last_played timestamp_ntz")
    )
    assert_same_rows(lookup_rows([("",), ("",), (None,)], "user_id string"), rows[:3])
    assert_same_rows(
        lookup_rows([("",), ("b",)], "user_id string", (EPOCH, EPOCH + DAY)), rows[:2]
    )
    assert_same_rows(lookup_rows([("", "A"), ("b", "a")], id_schema), rows[2:4])
    assert lookup_rows([], "song_id string", (EPOCH, EPOCH + DAY)) == []
    with pytest.raises(ValueError, match="by range"):
        interaction_store.table.read_around(
            interaction_store.table.read(), user_id=("user_id", "song_id")
        )
    assert interaction_store.replace(interaction_store.table.read().limit(0)).isEmpty()
    assert lookup_rows([("b",)], "user_id string") == []
