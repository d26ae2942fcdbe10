"""Reference SQL for list refresh and invalidation after all input has been processed."""

from playweave.plans.common_sql import CONTENT_RANKING, EVENT_PLAYS, HISTORY_AND_EVENTS

STREAM_REFRESH_LISTS = f"""
WITH {HISTORY_AND_EVENTS}, {CONTENT_RANKING}
SELECT *, user_id IN (SELECT user_id FROM event_plays) AS refreshed
FROM content_ranking WHERE rank <= 20
"""

STREAM_LIST_INVALIDATION = f"""
WITH {EVENT_PLAYS}
SELECT request_id, r.user_id, count(event_id) AS plays,
    CASE WHEN count(event_id) > 0 THEN 'invalidated' ELSE 'expired' END AS outcome,
    coalesce(min(received_at), requested_at + INTERVAL 300 SECOND) AS valid_until
FROM recommend_requests r
LEFT JOIN event_plays e ON e.user_id = r.user_id
    AND received_at > requested_at AND received_at < requested_at + INTERVAL 300 SECOND
WHERE r.user_id <> 0 GROUP BY request_id, r.user_id, requested_at
"""
