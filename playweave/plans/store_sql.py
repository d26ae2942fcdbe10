"""SQL queries for the expected output of the jobs that maintain stored lists and totals."""

from playweave.plans.common_sql import (
    ALL_PLAYS,
    CONFIDENCE,
    CONTENT_RANKING,
    COUNTED_PLAYS,
    EVENT_PLAYS,
    USER_TIERS,
)
from playweave.plans.hybrid_sql import HYBRID_RANKING
from playweave.plans.serving_sql import RESPONSES_FROM_FACTORS

WARM_LISTS_FROM_FACTORS = f"""
WITH {ALL_PLAYS}, {HYBRID_RANKING}
SELECT user_id, 'ensemble' AS model_type,
    row_number() OVER (ORDER BY total_plays DESC, user_id)::INT AS activity_rank, total_plays, tier,
    coalesce(len(listed), 0)::INT AS list_length, coalesce(listed, []) AS track_ids
FROM user_tiers
LEFT JOIN (SELECT user_id, list(track_id ORDER BY rank) AS listed
           FROM blend_ranking WHERE rank <= 20 GROUP BY user_id) USING (user_id)
WHERE history_rows > 0 QUALIFY activity_rank <= 1000
"""

ANSWERED_LISTS_FROM_FACTORS = f"""
SELECT * FROM (
    SELECT coalesce(model_type, 'ensemble') AS model_type, user_id, request_id,
        requested_at AS computed_at, coalesce(n, 20) AS n, list_length, track_ids
    FROM ({RESPONSES_FROM_FACTORS}) JOIN recommend_requests USING (request_id)
    WHERE status_code = 200 AND user_id <> 0)
QUALIFY row_number()
    OVER (PARTITION BY model_type, user_id ORDER BY computed_at DESC, request_id DESC) = 1
"""

REFRESH_STALE_LISTS = f"""
WITH {EVENT_PLAYS}, states AS (
    SELECT user_id,
        CASE WHEN last_received > asked_at THEN 'played'
            WHEN present - asked_at >= INTERVAL 300 SECOND THEN 'expired' ELSE 'fresh' END AS state,
        CASE WHEN state = 'fresh' THEN asked_at ELSE present END AS computed_at
    FROM (SELECT user_id, max(requested_at) AS asked_at,
              greatest((SELECT max(requested_at) FROM recommend_requests),
                       (SELECT max(received_at) FROM feedback_events)) AS present
          FROM recommend_requests WHERE user_id <> 0 GROUP BY user_id)
    LEFT JOIN (SELECT user_id, max(received_at) AS last_received FROM event_plays GROUP BY user_id)
    USING (user_id)
), plays AS (
    SELECT user_id, track_id, play_count FROM listening_history SEMI JOIN states USING (user_id)
    UNION ALL
    SELECT user_id, track_id, 1 FROM event_plays JOIN states USING (user_id)
    WHERE received_at <= computed_at
), {CONTENT_RANKING}
SELECT states.*, coalesce(listed, []) AS track_ids
FROM states
LEFT JOIN (SELECT user_id, list(track_id ORDER BY rank) AS listed
           FROM content_ranking WHERE rank <= 20 GROUP BY user_id) USING (user_id)
"""

MERGE_FEEDBACK_TOTALS = f"""
WITH {EVENT_PLAYS}
SELECT user_id, track_id, sum({COUNTED_PLAYS})::BIGINT AS total_plays,
    sum({CONFIDENCE}) AS confidence, max(played_at) AS last_played,
    CASE WHEN count(history_id) = 0 THEN 'inserted'
        WHEN count(event_id) = 0 THEN 'unchanged' ELSE 'updated' END AS merge_action
FROM (FROM listening_history UNION ALL BY NAME FROM event_plays) GROUP BY user_id, track_id
"""

CACHE_TIER_PLAN = f"""
WITH {ALL_PLAYS}, {USER_TIERS}
SELECT user_id, total_plays, activity_rank,
    CASE WHEN activity_rank <= ceil(everyone / 100) THEN 'hot'
        WHEN activity_rank <= ceil(everyone / 5) THEN 'warm' ELSE 'database' END AS cache_tier
FROM (SELECT *, row_number() OVER (ORDER BY total_plays DESC, user_id) AS activity_rank,
          count(*) OVER () AS everyone
      FROM activity)
"""

CACHE_TIER_TRAFFIC = f"""
SELECT coalesce(p.cache_tier, 'unplanned') AS cache_tier,
    count(DISTINCT p.user_id) AS planned_users, count(request_id) AS requests,
    coalesce(count(request_id) / nullif(sum(count(request_id)) OVER (), 0), 0) AS request_share
FROM ({CACHE_TIER_PLAN}) p FULL JOIN recommend_requests r ON nullif(r.user_id, 0) = p.user_id
GROUP BY 1
"""

HISTORY_RANGE_LOOKUP = """
WITH lookups AS (
    SELECT request_id, requested_at, 'user' AS side, user_id AS entity_id
    FROM recommend_requests WHERE user_id <> 0
    UNION SELECT request_id, requested_at, 'track', unnest(liked_track_ids) FROM recommend_requests
), sided AS (
    SELECT 'user' AS side, user_id AS entity_id, * FROM listening_history
    UNION ALL SELECT 'track', track_id, * FROM listening_history
)
SELECT request_id, l.side, l.entity_id, count(played_at) AS history_rows,
    coalesce(sum(greatest(coalesce(play_count, 1), 0)) FILTER (played_at IS NOT NULL), 0)::BIGINT
        AS total_plays,
    max(played_at) AS last_played
FROM lookups l LEFT JOIN sided s ON s.side = l.side AND s.entity_id = l.entity_id
    AND played_at >= requested_at - INTERVAL 30 DAY AND played_at < requested_at
WHERE l.entity_id IS NOT NULL GROUP BY request_id, l.side, l.entity_id
"""
