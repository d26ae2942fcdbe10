"""Reference SQL for the output of the feedback streams after all input has been processed."""

from playweave.plans.common_sql import CONFIDENCE, EVENT_PLAYS, rank_by

STREAM_FEEDBACK_INGEST = f"""
WITH {EVENT_PLAYS}
SELECT event_id,
    CASE WHEN user_id IS NULL THEN 'no_user' WHEN track_id IS NULL THEN 'no_track'
        WHEN user_id NOT IN (SELECT user_id FROM app_users) THEN 'unknown_user'
        WHEN track_id NOT IN (SELECT track_id FROM tracks) THEN 'unknown_track'
        ELSE 'accepted' END AS status,
    user_id, track_id, play_count, total_listen_time, played_at
FROM events_once
"""

STREAM_FEEDBACK_TOTALS = f"""
WITH {EVENT_PLAYS}
SELECT user_id, track_id, count(*) AS total_plays, sum({CONFIDENCE}) AS confidence,
    min(played_at) AS first_played, max(played_at) AS last_played
FROM event_plays GROUP BY user_id, track_id
"""

STREAM_TRENDING_DAILY = f"""
WITH {EVENT_PLAYS}
SELECT play_date, {rank_by("play_date", "plays DESC, track_id")}, track_id, plays
FROM (SELECT played_at::DATE AS play_date, track_id, count(*) AS plays
      FROM events_once WHERE track_id IS NOT NULL GROUP BY ALL)
QUALIFY rank <= 100
"""

STREAM_TIER_CHANGES = f"""
WITH {EVENT_PLAYS}, counted AS (
    SELECT user_id, coalesce(stored, 0) AS history_rows, event_id, received_at,
        history_rows + row_number() OVER (PARTITION BY user_id ORDER BY received_at, event_id)
            AS reached
    FROM event_plays
    LEFT JOIN (SELECT user_id, count(*) AS stored FROM listening_history GROUP BY user_id)
    USING (user_id)
)
SELECT user_id, CASE reached WHEN 5 THEN 'regular' ELSE 'active' END AS new_tier,
    history_rows, event_id, received_at
FROM counted WHERE reached IN (5, 50)
"""
