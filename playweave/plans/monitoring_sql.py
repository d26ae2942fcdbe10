"""Reference SQL for the expected output of the monitoring jobs."""

NORMALIZED_CALLS = """calls AS (
    SELECT *, CASE WHEN isfinite(duration_ms) AND duration_ms >= 0 THEN duration_ms END AS timed_ms,
        CASE WHEN url_path IN ('/recommend', '/cold-start', '/feedback', '/health', '/metrics')
            THEN url_path
            WHEN regexp_full_match(url_path, '/track/[^/]+/similar') THEN '/track/{id}/similar'
            ELSE 'other' END AS route
    FROM request_log
)"""

EXPORT_SERVICE_METRICS = """
SELECT *, coalesce((hot_hits + warm_hits) / nullif(total_requests, 0), 0) AS hit_rate,
    coalesce(hot_hits / nullif(total_requests, 0), 0) AS hot_hit_rate,
    coalesce(warm_hits / nullif(total_requests, 0), 0) AS warm_hit_rate,
    coalesce(misses / nullif(total_requests, 0), 0) AS miss_rate
FROM (
    SELECT count(*) AS total_requests, count(*) FILTER (cache_outcome = 'hot') AS hot_hits,
        count(*) FILTER (cache_outcome = 'warm') AS warm_hits,
        count(*) FILTER (cache_outcome = 'miss') AS misses
    FROM request_log WHERE cache_outcome IN ('hot', 'warm', 'miss'))
"""

LATENCY_REPORT = f"""
WITH {NORMALIZED_CALLS}
SELECT route, count(*) AS requests, count(*) FILTER (status_code >= 400) AS error_requests,
    count(timed_ms) AS timed_requests, count(*) FILTER (timed_ms > 100) AS slow_requests,
    min(timed_ms) FILTER (100 * at_or_below >= 50 * all_timed) AS p50_ms,
    min(timed_ms) FILTER (100 * at_or_below >= 95 * all_timed) AS p95_ms,
    min(timed_ms) FILTER (100 * at_or_below >= 99 * all_timed) AS p99_ms,
    p50_ms < 10 AND p95_ms < 50 AND p99_ms < 100 AS meets_targets
FROM (SELECT *, count(timed_ms) OVER (PARTITION BY route ORDER BY timed_ms) AS at_or_below,
          count(timed_ms) OVER (PARTITION BY route) AS all_timed
      FROM calls)
GROUP BY route
"""

LATENCY_HISTOGRAM = f"""
WITH {NORMALIZED_CALLS}
SELECT route, upper_bound, count(*) FILTER (timed_ms <= limit_ms) AS requests
FROM calls, (VALUES ('0.01', 10), ('0.05', 50), ('0.1', 100), ('+Inf', 'inf'::DOUBLE))
    buckets (upper_bound, limit_ms)
WHERE timed_ms IS NOT NULL GROUP BY route, upper_bound
"""

SORTED_DAILY_DURATIONS = f"""
WITH {NORMALIZED_CALLS}
SELECT logged_at::DATE AS log_date, route, list(timed_ms ORDER BY timed_ms) AS durations
FROM calls WHERE timed_ms IS NOT NULL GROUP BY ALL
"""
