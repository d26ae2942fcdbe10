"""Reference SQL for the expected output of the matrix and split jobs."""

from playweave.plans.common_sql import CONFIDENCE, COUNTED_PLAYS, TIME_SPLIT

USER_HISTORY = """
SELECT history_id, user_id, track_id, play_count FROM listening_history
WHERE user_id IN (SELECT user_id FROM recommend_requests WHERE user_id <> 0)
"""

INTERACTION_MATRIX = f"""
SELECT user_id, track_id, count(*) AS history_rows, sum({COUNTED_PLAYS})::BIGINT AS total_plays,
    sum({CONFIDENCE}) AS confidence, 1 + 40 * sum({CONFIDENCE}) AS training_weight,
    max(played_at) AS last_played
FROM listening_history GROUP BY user_id, track_id
"""

INDEX_IDS = """
SELECT 'user' AS side, user_id AS entity_id,
    (row_number() OVER (ORDER BY min(history_id)) - 1)::INT AS idx
FROM listening_history GROUP BY user_id
UNION ALL
SELECT 'track', track_id, (row_number() OVER (ORDER BY min(history_id)) - 1)::INT
FROM listening_history GROUP BY track_id
"""

MATRIX_STATS = """
SELECT *, cells / nullif(user_count::DOUBLE * track_count, 0) AS density, 1 - density AS sparsity
FROM (
    SELECT count(*) AS history_rows, count(DISTINCT user_id) AS user_count,
        count(DISTINCT track_id) AS track_count, count(DISTINCT (user_id, track_id)) AS cells
    FROM listening_history)
"""

EXACT_MATRIX_SIZES_BY_PERIOD = """
SELECT period, count(*) AS history_rows, count(DISTINCT user_id) AS user_count,
    count(DISTINCT track_id) AS track_count, count(DISTINCT (user_id, track_id)) AS cells
FROM (SELECT *, unnest([strftime(played_at, '%Y-%m'), 'all']) AS period FROM listening_history)
WHERE period IS NOT NULL GROUP BY period
"""

TEMPORAL_SPLIT = f"""
WITH {TIME_SPLIT} SELECT history_id, user_id, track_id, split, cutoff FROM time_split
"""

LEAVE_NEWEST_OUT_SPLIT = """
SELECT *, CASE
    WHEN row_number() OVER (PARTITION BY user_id ORDER BY last_played DESC NULLS LAST, song_id)
        <= count(*) OVER (PARTITION BY user_id) // 5
    THEN 'test' ELSE 'train' END AS split
FROM (
    SELECT user_id, song_id, sum(coalesce(play_count, 0))::BIGINT AS total_plays,
        max(last_played) AS last_played
    FROM interactions GROUP BY user_id, song_id)
"""
