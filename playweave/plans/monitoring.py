"""Jobs that compute service health metrics from the request log."""

from pyspark.sql import DataFrame, SparkSession

from playweave.operators.monitoring import (
    compute_cache_metrics,
    compute_duration_histogram,
    estimate_daily_latency,
    compute_latency_by_route,
    metrics_page,
    normalize_request_log,
    filter_slow_calls,
)
from playweave.plans.common import publish
from playweave.sources import files
from playweave.sources.inputs import read_table
from playweave.sources.schemas import REQUEST_LOG
from playweave.sources.scratch import materialize, resolve_output_folder
from playweave.sources.tables import VersionedFolder


def export_service_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return cache hit counts and rates, and write them to ``metrics.txt`` in ``metrics_page``."""
    cache_metrics = materialize(
        compute_cache_metrics(read_table(spark, data_dir, REQUEST_LOG))
    )
    metrics_folder = VersionedFolder(
        spark, f"{resolve_output_folder(spark, output_dir)}/metrics_page"
    )
    with metrics_folder.commit() as version_dir:
        files.write_text(
            spark, f"{version_dir}/metrics.txt", metrics_page(cache_metrics.first())
        )
    return cache_metrics


def latency_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report errors, slow calls and exact latency percentiles per route. Writes ``slow_requests``."""
    calls = normalize_request_log(read_table(spark, data_dir, REQUEST_LOG))
    publish(filter_slow_calls(calls), output_dir, "slow_requests")
    return compute_latency_by_route(calls)


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cumulative request duration histogram per route, with bucket bounds in seconds."""
    return compute_duration_histogram(
        normalize_request_log(read_table(spark, data_dir, REQUEST_LOG))
    )


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency percentiles per day and route in a single pass, without sorting the log."""
    return estimate_daily_latency(
        normalize_request_log(read_table(spark, data_dir, REQUEST_LOG))
    )
