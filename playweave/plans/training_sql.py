"""SQL queries for the expected output of the training jobs."""

from playweave.plans.common_sql import EVENT_PLAYS, FACTOR_SCORES
from playweave.plans.evaluation_sql import SONG_LIST_METRICS

# Also requires the saved train/test split to be registered as the ``song_split`` view.
SONG_METRICS_FROM_FACTORS = f"""
WITH {FACTOR_SCORES}, offered AS (SELECT user_id, item_id AS song_id, score FROM factor_scores),
{SONG_LIST_METRICS}
"""

RETRAIN_AND_REPUBLISH = f"""
WITH {EVENT_PLAYS}, cycles AS (
    SELECT time_bucket(INTERVAL 6 HOUR, newest) - to_hours(6 * back) AS cutoff,
        back = 0 AS is_current
    FROM (SELECT max(received_at) AS newest FROM feedback_events), range(2) steps (back)
    WHERE newest IS NOT NULL
), cells AS (
    SELECT cutoff, user_id, track_id FROM cycles, listening_history
    UNION SELECT cutoff, user_id, track_id FROM cycles JOIN event_plays ON received_at < cutoff
), sizes AS (
    SELECT cutoff, count(DISTINCT user_id) AS trained_users,
        count(DISTINCT track_id) AS trained_tracks, count(user_id) AS pairs, is_current
    FROM cycles LEFT JOIN cells USING (cutoff) GROUP BY cutoff, is_current
), reports AS (
    SELECT cutoff, user_id, count(*) AS history_rows
    FROM (SELECT cutoff, user_id FROM cycles, listening_history
          UNION ALL SELECT cutoff, user_id FROM cycles JOIN event_plays ON received_at < cutoff)
    GROUP BY ALL
), heard AS (
    SELECT cutoff, user_id, count(*) AS of_trained, count(title) AS of_catalog
    FROM cells LEFT JOIN tracks USING (track_id) GROUP BY ALL
), served AS (
    SELECT cutoff, count(*) AS lists
    FROM reports JOIN heard USING (cutoff, user_id) JOIN sizes USING (cutoff)
    WHERE is_current AND ((history_rows >= 5 AND of_trained < trained_tracks)
        OR (history_rows < 50 AND of_catalog < (SELECT count(*) FROM tracks)))
    GROUP BY cutoff
)
SELECT sizes.*, coalesce(lists, 0) AS live_lists FROM sizes LEFT JOIN served USING (cutoff)
"""

RANDOM_BASELINE_SONG_PRECISION = """
WITH trained AS (SELECT DISTINCT song_id FROM song_split WHERE split = 'train')
SELECT avg(hits / ((SELECT count(*) FROM trained) - heard))
FROM (
    SELECT count(*) FILTER (split = 'test') AS hits, count(*) FILTER (split = 'train') AS heard
    FROM song_split JOIN trained USING (song_id) GROUP BY user_id HAVING heard > 0)
"""
