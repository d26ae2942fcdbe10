"""Reference SQL for the output of the monitoring stream after all input has been processed."""

from playweave.plans.monitoring_sql import NORMALIZED_CALLS

STREAM_SERVICE_METRICS = f"""
WITH {NORMALIZED_CALLS}
SELECT time_bucket(INTERVAL 5 MINUTE, logged_at) AS window_start, route, count(*) AS requests,
    count(*) FILTER (status_code >= 400) AS error_requests,
    count(*) FILTER (timed_ms > 100) AS slow_requests, avg(timed_ms) AS mean_ms,
    count(*) FILTER (cache_outcome IN ('hot', 'warm')) AS cache_hits,
    count(*) FILTER (cache_outcome = 'miss') AS cache_misses
FROM calls GROUP BY ALL
"""
