"""Jobs fully expressible in SQL match their reference queries on edge-case and empty tables."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from playweave.cli import JOBS
from tests.support import TABLE_SPECS, Dataset, get_physical_plan

ALL_PAIRS_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")


def get_job_sql(job) -> str | None:
    module = f"{job.__module__}_sql"
    return (
        getattr(import_module(module), job.__name__.upper(), None)
        if find_spec(module)
        else None
    )


JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_job_sql(job)]


@pytest.fixture(scope="module")
def empty(tmp_path_factory):
    return Dataset.write(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLE_SPECS, [])
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, data, name):
    result_df = JOBS[name](spark, data.folder)
    data.assert_matches(result_df, get_job_sql(JOBS[name]))
    assert not any(join in get_physical_plan(result_df) for join in ALL_PAIRS_JOINS)


@pytest.mark.parametrize(
    "name",
    [
        "content_recommend",
        "dashboard_similar_songs",
        "preference_candidates",
        "unify_stores",
        "validate_service_store",
    ],
)
def test_large_data_paths_match_reference_sql(spark, data, large_data_paths, name):
    data.assert_matches(JOBS[name](spark, data.folder), get_job_sql(JOBS[name]))


@pytest.mark.parametrize(
    "name",
    [
        "export_service_metrics",
        "history_range_lookup",
        "latency_report",
        "matrix_stats",
        "setup_trainer_store",
        "stream_expire_lists",
        "stream_trending_daily",
        "temporal_split",
    ],
)
def test_job_matches_reference_sql_on_empty_tables(spark, empty, name):
    empty.assert_matches(JOBS[name](spark, empty.folder), get_job_sql(JOBS[name]))
