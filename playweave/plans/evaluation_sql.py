"""Reference SQL for the output of the evaluation jobs."""

from playweave.plans.common_sql import (
    ALL_PLAYS,
    ALS_RANKING,
    CONTENT_RANKING,
    TRAIN_PLAYS_AND_TRUTH,
    TRACK_PLAYS,
    TRACK_VECTORS,
    cosine,
    rank_by,
)
from playweave.plans.matrix_sql import LEAVE_NEWEST_OUT_SPLIT

# The next three fragments read a relation ``lists`` with columns user_id, rank and track_id.
USER_METRICS = """user_metrics AS (
    SELECT user_id, truth_size, coalesce(entries, 0) AS list_length, coalesce(found, 0) AS hits,
        found / entries AS precision_at_20, found / truth_size AS recall_at_20,
        gain / list_sum(list_transform(range(least(20, truth_size)), lambda r: 1 / log2(r + 2)))
            AS ndcg_at_20
    FROM (SELECT user_id, count(*) AS truth_size FROM truth GROUP BY user_id)
    LEFT JOIN (
        SELECT user_id, count(*) AS entries, count(hit) AS found,
            coalesce(sum(hit / log2(rank + 1)), 0) AS gain
        FROM lists LEFT JOIN (SELECT *, 1 AS hit FROM truth) USING (user_id, track_id)
        GROUP BY user_id) USING (user_id)
)"""

USER_DIVERSITY = f"""listed_vectors AS (
    SELECT user_id, track_id, coalesce(vector, [0, 0, 0, 0, 0, 0]) AS vector
    FROM lists LEFT JOIN track_vectors USING (track_id)
), user_diversity AS (
    SELECT a.user_id, count(DISTINCT a.track_id) AS list_length, round(coalesce(
        avg(1 - {cosine("a.vector", "b.vector")}) FILTER (a.track_id < b.track_id), 0), 9
    ) AS diversity
    FROM listed_vectors a JOIN listed_vectors b ON a.user_id = b.user_id GROUP BY a.user_id
)"""

CATALOG_COVERAGE = f"""{TRACK_PLAYS}, reach AS (
    SELECT count(*) AS catalog_tracks, count(*) FILTER (in_tail) AS tail_tracks,
        count(entries) AS listed_tracks, count(entries) FILTER (in_tail) AS listed_tail_tracks,
        coalesce(listed_tracks / nullif(catalog_tracks, 0), 0) AS coverage,
        coalesce(listed_tail_tracks / nullif(tail_tracks, 0), 0) AS novelty,
        coalesce(sum(entries) FILTER (in_tail) / sum(entries), 0) AS tail_entry_share
    FROM track_plays
    LEFT JOIN (SELECT track_id, count(*) AS entries FROM lists GROUP BY track_id) USING (track_id)
)"""

CONTENT_LISTS = f"{CONTENT_RANKING}, lists AS (FROM content_ranking WHERE rank <= 20)"

CONTENT_RANKING_METRICS = f"""
WITH {TRAIN_PLAYS_AND_TRUTH}, {CONTENT_LISTS}, {USER_METRICS} SELECT * FROM user_metrics
"""

COVERAGE_AND_NOVELTY = (
    f"WITH {ALL_PLAYS}, {CONTENT_LISTS}, {CATALOG_COVERAGE} SELECT * FROM reach"
)

LIST_DIVERSITY = (
    f"WITH {ALL_PLAYS}, {CONTENT_LISTS}, {USER_DIVERSITY} SELECT * FROM user_diversity"
)

TEST_USERS_CONTENT_LISTS = f"""
WITH {TRAIN_PLAYS_AND_TRUTH}, {CONTENT_LISTS} SELECT * FROM lists SEMI JOIN truth USING (user_id)
"""

ACCURACY_AND_COVERAGE = f"""{USER_METRICS}
SELECT count(*) AS test_users, count(precision_at_20) AS scored_users,
    (SELECT count(DISTINCT track_id) FROM plays) AS trained_tracks,
    coalesce(avg(precision_at_20), 0) AS precision_at_20,
    coalesce(avg(recall_at_20), 0) AS recall_at_20,
    coalesce((SELECT count(DISTINCT track_id) FROM lists SEMI JOIN truth USING (user_id))
        / (SELECT nullif(count(DISTINCT track_id), 0) FROM plays), 0) AS coverage
FROM user_metrics"""

EVALUATION_FROM_FACTORS = f"""
WITH {TRAIN_PLAYS_AND_TRUTH}, {ALS_RANKING}, lists AS (FROM als_ranking WHERE rank <= 20),
{ACCURACY_AND_COVERAGE}
"""

# The next two queries evaluate stored recommendations, registered as the view ``lists``.
EVALUATION_FROM_LISTS = f"WITH {TRAIN_PLAYS_AND_TRUTH}, {ACCURACY_AND_COVERAGE}"

COMPARISON_FROM_LISTS = f"""
WITH {TRAIN_PLAYS_AND_TRUTH}, {TRACK_VECTORS}, {USER_METRICS}, {USER_DIVERSITY}, {CATALOG_COVERAGE}
SELECT count(*) AS test_users, count(precision_at_20) AS scored_users,
    coalesce(avg(precision_at_20), 0) AS precision_at_20,
    coalesce(avg(recall_at_20), 0) AS recall_at_20, coalesce(avg(ndcg_at_20), 0) AS ndcg_at_20,
    (SELECT coverage FROM reach) AS coverage,
    (SELECT coalesce(avg(diversity), 0) FROM user_diversity) AS diversity,
    (SELECT novelty FROM reach) AS novelty
FROM user_metrics
"""

# Evaluates the candidates in ``offered`` (user_id, song_id, score) against ``song_split``.
SONG_LIST_METRICS = f"""train AS (FROM song_split WHERE split = 'train'),
test AS (SELECT user_id, song_id, 1 AS hit FROM song_split WHERE split = 'test'),
lists AS (
    SELECT user_id, song_id, {rank_by("user_id", "score DESC, song_id")}
    FROM offered SEMI JOIN test USING (user_id) ANTI JOIN train USING (user_id, song_id)
    QUALIFY rank <= 10
), per_user AS (
    SELECT user_id, avg(coalesce(hit, 0)) FILTER (rank <= 5) AS at_5,
        avg(coalesce(hit, 0)) AS at_10, sum(coalesce(hit, 0) / log2(rank + 1)) AS gain
    FROM lists LEFT JOIN test USING (user_id, song_id) GROUP BY user_id
)
SELECT count(*) AS test_users, count(gain) AS scored_users,
    coalesce(avg(at_5), 0) AS precision_at_5, coalesce(avg(at_10), 0) AS precision_at_10,
    coalesce(avg(gain / list_sum(
        list_transform(range(least(10, truth_size)), lambda r: 1 / log2(r + 2)))), 0) AS ndcg_at_10,
    coalesce((SELECT count(DISTINCT song_id) FROM lists)
        / (SELECT nullif(count(DISTINCT song_id), 0) FROM train), 0) AS coverage
FROM (SELECT user_id, count(*) AS truth_size FROM test GROUP BY user_id)
LEFT JOIN per_user USING (user_id)"""

POPULARITY_BASELINE_METRICS = f"""
WITH song_split AS ({LEAVE_NEWEST_OUT_SPLIT}), offered AS (
    FROM (SELECT DISTINCT user_id FROM song_split),
        (SELECT song_id, sum(total_plays) AS score FROM song_split
         WHERE split = 'train' GROUP BY song_id)
), {SONG_LIST_METRICS}
"""

FEEDBACK_MODEL_REPORT = """
SELECT CASE WHEN model_type IS NULL THEN 'none'
        WHEN model_type IN ('ensemble', 'als', 'content') THEN model_type ELSE 'other' END AS model,
    count(*) AS plays, count(DISTINCT user_id) AS user_count,
    count(DISTINCT track_id) AS track_count, count(timed) AS timed_plays,
    avg(timed) AS mean_seconds, stddev_samp(timed) AS std_seconds
FROM (
    SELECT DISTINCT *,
        CASE WHEN isfinite(listen_seconds) AND listen_seconds >= 0 THEN listen_seconds END AS timed
    FROM feedback_events)
GROUP BY model
"""

RANDOM_BASELINE_RECALL = f"""
WITH {TRAIN_PLAYS_AND_TRUTH}, candidates AS (
    SELECT user_id, (SELECT count(DISTINCT track_id) FROM plays) - count(DISTINCT track_id) AS size
    FROM plays GROUP BY user_id HAVING size > 0
), findable AS (
    SELECT user_id, count(*) AS tracks
    FROM truth SEMI JOIN plays USING (track_id) ANTI JOIN plays p USING (user_id, track_id)
    GROUP BY user_id
)
SELECT avg(coalesce(tracks, 0) * least(20 / size, 1) / truth_size)
FROM (SELECT user_id, count(*) AS truth_size FROM truth GROUP BY user_id)
JOIN candidates USING (user_id) LEFT JOIN findable USING (user_id)
"""

LISTENING_OUTCOMES = """
SELECT user_id, model_type AS model, listen_seconds AS outcome
FROM (SELECT DISTINCT * FROM feedback_events)
WHERE user_id IS NOT NULL AND isfinite(listen_seconds) AND listen_seconds >= 0
    AND model_type IN ('als', 'content', 'ensemble')
"""

# Deterministic columns of the model comparison. The confidence intervals are random, so omitted.
LISTENING_MEAN_DIFFERENCES = f"""
WITH means AS (
    SELECT model, count(DISTINCT user_id) AS users, avg(outcome) AS mean
    FROM ({LISTENING_OUTCOMES}) GROUP BY model
)
SELECT a.model AS model_a, b.model AS model_b, a.users AS users_a, b.users AS users_b,
    a.mean AS mean_a, b.mean AS mean_b, a.mean - b.mean AS difference
FROM means a JOIN means b ON a.model < b.model
"""
