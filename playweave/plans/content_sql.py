"""Reference SQL for the output of the content-based jobs."""

from playweave.plans.common_sql import (
    ALL_PLAYS,
    CONTENT_RANKING,
    FINITE_VALUE,
    LIKED_RANKING,
    TASTE_SCORE,
    TRACK_VECTORS,
    USER_PROFILES,
    cosine,
    per_feature,
    rank_by,
)

CONTENT_RECOMMEND = f"""
WITH {ALL_PLAYS}, {CONTENT_RANKING}
SELECT user_id, rank, track_id, score, title, artist
FROM content_ranking JOIN tracks USING (track_id) WHERE rank <= 20
"""

ALL_CONTENT_CANDIDATES = (
    f"WITH {ALL_PLAYS}, {CONTENT_RANKING} SELECT * FROM content_ranking"
)

ALL_CONTENT_NEIGHBOURS = f"""
WITH {TRACK_VECTORS}
SELECT track_id, {rank_by("track_id", "score DESC, similar_track_id")}, similar_track_id, score
FROM (
    SELECT a.track_id, b.track_id AS similar_track_id,
        round({cosine("a.vector", "b.vector")}, 9) AS score
    FROM track_vectors a, track_vectors b WHERE a.track_id <> b.track_id)
"""

CONTENT_SIMILAR_TRACKS = f"""
SELECT n.*, title, artist
FROM ({ALL_CONTENT_NEIGHBOURS}) n JOIN tracks t ON t.track_id = similar_track_id WHERE rank <= 20
"""

Z_SCORE_FROM_EXISTING_TRACKS = """coalesce(CASE
    WHEN min({name}) FILTER (NOT is_new) OVER () < max({name}) FILTER (NOT is_new) OVER ()
    THEN ({name} - avg({name}) FILTER (NOT is_new) OVER ())
        / stddev_pop({name}) FILTER (NOT is_new) OVER () END, 0)"""

ABSORB_NEW_TRACKS = f"""
WITH vectors AS MATERIALIZED (
    SELECT track_id, is_new, [{per_feature(Z_SCORE_FROM_EXISTING_TRACKS)}] AS vector
    FROM (
        SELECT track_id, {per_feature(FINITE_VALUE)},
            coalesce(created_at::DATE = max(created_at::DATE) OVER (), false) AS is_new
        FROM tracks)
), lists AS (
    SELECT *, {rank_by("track_id", "score DESC, similar_track_id")}
    FROM (
        SELECT a.track_id, b.track_id AS similar_track_id, a.is_new, b.is_new AS lists_new,
            round({cosine("a.vector", "b.vector")}, 9) AS score
        FROM vectors a, vectors b WHERE a.track_id <> b.track_id)
    QUALIFY rank <= 20
)
SELECT track_id, rank, similar_track_id, score,
    CASE WHEN is_new THEN 'added' WHEN bool_or(lists_new) OVER (PARTITION BY track_id)
        THEN 'updated' ELSE 'unchanged' END AS list_state
FROM lists
"""

LIKED_TRACK_RECOMMEND = f"""
WITH {TRACK_VECTORS}, {LIKED_RANKING} SELECT * FROM liked_ranking WHERE rank <= 20
"""

NEW_TRACK_RECOMMEND = f"""
WITH {ALL_PLAYS}, {USER_PROFILES},
unplayed AS (SELECT * FROM track_vectors ANTI JOIN plays USING (track_id))
SELECT user_id, {rank_by("user_id", "score DESC, track_id")}, track_id, score
FROM (SELECT user_id, track_id, {TASTE_SCORE} FROM profiles, unplayed) QUALIFY rank <= 20
"""

MMR_RERANK = f"""
WITH RECURSIVE {ALL_PLAYS}, {CONTENT_RANKING}, turns AS (
    SELECT user_id, 1 AS turn, track_id, rank AS original_rank, score AS relevance, vector,
        NULL::DOUBLE AS closeness, round(7e-1 * score, 9) AS mmr_score
    FROM content_ranking JOIN track_vectors USING (track_id) WHERE rank <= 40
    UNION ALL
    SELECT user_id, turn + 1, track_id, original_rank, relevance, vector,
        greatest(closeness, {cosine("vector", "picked_vector")}) AS closest,
        round(7e-1 * relevance - 3e-1 * closest, 9)
    FROM (
        SELECT *, first_value(vector) OVER w AS picked_vector, row_number() OVER w AS place
        FROM turns WINDOW w AS (PARTITION BY user_id ORDER BY mmr_score DESC, track_id))
    WHERE place > 1 AND turn < 20
)
SELECT user_id, turn AS rank, track_id, original_rank, relevance, mmr_score FROM turns
QUALIFY row_number() OVER (PARTITION BY user_id, turn ORDER BY mmr_score DESC, track_id) = 1
"""

EXPLAIN_FEATURES = f"""
WITH {ALL_PLAYS}, {CONTENT_RANKING}
SELECT *, 1 - abs(user_preference - track_value) AS match_score
FROM (
    SELECT user_id, track_id, unnest([{per_feature("'{name}'")}]) AS feature,
        unnest(taste) AS user_preference, unnest(vector) AS track_value
    FROM content_ranking JOIN profiles USING (user_id) JOIN track_vectors USING (track_id)
    WHERE rank <= 20)
"""
