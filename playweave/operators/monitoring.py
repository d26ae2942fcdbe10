"""Service health metrics from the request log: cache hits, errors and latency."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    percentile_approx,
    struct,
    try_divide,
    when,
    window,
    zip_with,
)

from playweave.functions.numbers import safe_divide, valid_duration
from playweave.functions.text import normalize_route
from playweave.operators.quantiles import exact_percentiles, extent
from playweave.sources.scratch import materialize

# The service's latency targets in milliseconds by percentile, and the slow-request threshold.
LATENCY_TARGETS_MS = {50: 10, 95: 50, 99: 100}
SLOW_THRESHOLD_MS = 100
MIN_ERROR_STATUS_CODE = 400
# Histogram bucket upper bounds: the published label in seconds, mapped to milliseconds.
DURATION_BUCKETS = {"0.01": 10.0, "0.05": 50.0, "0.1": 100.0, "+Inf": float("inf")}
SKETCH_ACCURACY = 10_000
WINDOW_KEYS = ["window_start", "route"]
MEAN_COMPONENT_COLUMNS = ["timed_requests", "total_ms"]


def normalize_request_log(log: DataFrame) -> DataFrame:
    """Add the normalized ``route`` and set invalid ``duration_ms`` values to null."""
    return log.withColumns(
        {"route": normalize_route(), "duration_ms": valid_duration("duration_ms")}
    )


def filter_slow_calls(requests: DataFrame) -> DataFrame:
    return requests.filter(_is_slow()).select(
        "log_id", "logged_at", "url_path", "duration_ms"
    )


def compute_cache_metrics(log: DataFrame) -> DataFrame:
    """Compute one row of cache hit and miss counts and rates. Rates are 0 without any lookups."""
    outcome = col("cache_outcome")
    hot, warm, miss = (count_if(outcome == kind) for kind in ("hot", "warm", "miss"))
    total = hot + warm + miss
    return log.agg(
        total.alias("total_requests"),
        hot.alias("hot_hits"),
        warm.alias("warm_hits"),
        miss.alias("misses"),
        safe_divide(hot + warm, total).alias("hit_rate"),
        safe_divide(hot, total).alias("hot_hit_rate"),
        safe_divide(warm, total).alias("warm_hit_rate"),
        safe_divide(miss, total).alias("miss_rate"),
    )


def metrics_page(counters: Row) -> str:
    """Format the cache counters as name-value lines for a metrics scraper."""
    return (
        f"cache_hit_rate {counters.hit_rate:.4f}\n"
        f"cache_hot_hits_total {counters.hot_hits}\n"
        f"cache_warm_hits_total {counters.warm_hits}\n"
        f"cache_misses_total {counters.misses}\n"
    )


def compute_latency_by_route(requests: DataFrame) -> DataFrame:
    """Compute per-route request counts, exact percentiles and whether all are below target."""
    counts = materialize(
        requests.groupBy("route").agg(
            count("*").alias("requests"),
            count_if(_is_error()).alias("error_requests"),
            count("duration_ms").alias("timed_requests"),
            count_if(_is_slow()).alias("slow_requests"),
            struct(*extent("duration_ms")).alias("extent"),
        )
    )
    extents = counts.filter("timed_requests > 0").select("route", "extent.*")
    by_route = exact_percentiles(
        requests, "duration_ms", list(LATENCY_TARGETS_MS), "route", extents
    )
    percentiles = lit(None).cast("array<double>")
    for route, values in by_route.items():
        percentiles = when(col("route") == route, lit(values)).otherwise(percentiles)
    targets = lit(list(LATENCY_TARGETS_MS.values()))
    below_target = zip_with(percentiles, targets, lambda value, target: value < target)
    meets_targets = array_min(below_target).alias("meets_targets")
    return counts.drop("extent").select(
        "*", *_percentile_columns(percentiles), meets_targets
    )


def estimate_daily_latency(requests: DataFrame) -> DataFrame:
    """Estimate percentiles per day and route from mergeable sketches, within 0.01% rank error."""
    quantiles = [percent / 100 for percent in LATENCY_TARGETS_MS]
    estimates = percentile_approx("duration_ms", quantiles, SKETCH_ACCURACY)
    return (
        requests.dropna(subset="duration_ms")
        .groupBy(col("logged_at").cast("date").alias("log_date"), "route")
        .agg(count("*").alias("timed_requests"), *_percentile_columns(estimates))
    )


def compute_duration_histogram(requests: DataFrame) -> DataFrame:
    """Compute a cumulative histogram of request durations per route."""
    buckets = [
        struct(
            lit(label).alias("upper_bound"),
            count_if(col("duration_ms") <= bound).alias("requests"),
        )
        for label, bound in DURATION_BUCKETS.items()
    ]
    timed_requests = requests.dropna(subset="duration_ms")
    histograms = timed_requests.groupBy("route").agg(array(*buckets).alias("buckets"))
    return histograms.select("route", inline("buckets"))


def aggregate_traffic_windows(requests: DataFrame, window_minutes: int) -> DataFrame:
    """Aggregate traffic, errors, latency and cache usage per tumbling window and route.

    Supports streaming input. The last two columns are the count and sum behind the mean, which
    :func:`merge_windows` needs.
    """
    outcome = col("cache_outcome")
    windows = requests.groupBy(
        window("logged_at", f"{window_minutes} minutes"), "route"
    ).agg(
        count("*").alias("requests"),
        count_if(_is_error()).alias("error_requests"),
        count_if(_is_slow()).alias("slow_requests"),
        avg("duration_ms").alias("mean_ms"),
        count_if(outcome.isin("hot", "warm")).alias("cache_hits"),
        count_if(outcome == "miss").alias("cache_misses"),
        count("duration_ms").alias("timed_requests"),
        F.sum("duration_ms").alias("total_ms"),
    )
    return windows.select(
        col("window.start").alias("window_start"), *windows.columns[1:]
    )


def merge_windows(windows: DataFrame) -> DataFrame:
    """Merge partial :func:`aggregate_traffic_windows` results into one row per window and route."""
    aggs = {name: F.sum(name) for name in windows.columns if name not in WINDOW_KEYS}
    aggs["mean_ms"] = try_divide(aggs["total_ms"], aggs["timed_requests"])
    return windows.groupBy(WINDOW_KEYS).agg(
        *(expr.alias(name) for name, expr in aggs.items())
    )


def _is_error() -> Column:
    return col("status_code") >= MIN_ERROR_STATUS_CODE


def _is_slow() -> Column:
    return col("duration_ms") > SLOW_THRESHOLD_MS


def _percentile_columns(values: Column) -> list[Column]:
    names = [f"p{percent}_ms" for percent in LATENCY_TARGETS_MS]
    return [values[i].alias(name) for i, name in enumerate(names)]
