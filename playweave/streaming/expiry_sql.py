"""Reference SQL for the expiring list store after all input has been processed."""

from playweave.plans.common_sql import CONTENT_RANKING, HISTORY_AND_EVENTS

STREAM_EXPIRE_LISTS = f"""
WITH {HISTORY_AND_EVENTS}, {CONTENT_RANKING}, clock AS (
    SELECT date_trunc('millisecond', max(time)) AS now
    FROM (SELECT requested_at FROM recommend_requests
          UNION ALL SELECT received_at FROM feedback_events) times (time)
), asked AS (
    SELECT user_id, max(requested_at) AS requested_at
    FROM recommend_requests WHERE user_id <> 0 GROUP BY user_id
), lists AS (
    SELECT user_id, list(track_id ORDER BY rank) AS ids
    FROM content_ranking WHERE rank <= 20 GROUP BY user_id
)
SELECT user_id, requested_at,
    if(now < date_trunc('millisecond', requested_at) + INTERVAL 300 SECOND, 'fresh', 'expired')
        AS state,
    if(state = 'fresh', coalesce(ids, []), NULL) AS track_ids
FROM asked LEFT JOIN lists USING (user_id), clock
"""
