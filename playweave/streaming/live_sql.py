"""Reference SQL for the live service's responses, replaying requests sequentially."""

from playweave.plans.common_sql import ALL_PLAYS, EVENT_PLAYS
from playweave.plans.serving_sql import RESPONSES_FROM_FACTORS

# Responses computed from the plays received up to the timestamp in the SQL variable `as_of`.
POINT_IN_TIME_RESPONSES_FROM_FACTORS = RESPONSES_FROM_FACTORS.replace(
    ALL_PLAYS,
    f"""{EVENT_PLAYS}, plays AS (
        FROM listening_history
        UNION ALL BY NAME FROM event_plays WHERE received_at <= getvariable('as_of'))""",
)

# The expected cache outcome (hit or miss) for each cacheable response in the `responses` view.
CACHE_OUTCOMES_FROM_RESPONSES = f"""
WITH RECURSIVE {EVENT_PLAYS}, asked AS (
    SELECT request_id, r.user_id, r.requested_at AS time,
        dense_rank() OVER (ORDER BY r.user_id, r.model_type, r.n, model_cutoff) AS list,
        row_number() OVER (PARTITION BY r.user_id, r.model_type, r.n, model_cutoff
            ORDER BY r.requested_at, request_id) AS turn
    FROM responses r JOIN recommend_requests USING (request_id)
    WHERE status_code = 200 AND r.user_id IS NOT NULL AND coalesce(len(liked_track_ids), 0) = 0
), steps AS (
    SELECT request_id, list, turn, false AS is_hit, time AS computed_at FROM asked WHERE turn = 1
    UNION ALL
    SELECT request_id, list, turn, is_hit, if(is_hit, computed_at, time)
    FROM (
        SELECT a.*, s.computed_at,
            time < date_trunc('second', s.computed_at) + INTERVAL 300 SECOND AND NOT EXISTS (
                FROM event_plays p
                WHERE p.user_id = a.user_id AND received_at > s.computed_at AND received_at <= time
            ) AS is_hit
        FROM steps s JOIN asked a ON a.list = s.list AND a.turn = s.turn + 1)
)
SELECT request_id, if(is_hit, 'hit', 'miss') AS cache_outcome FROM steps
"""
