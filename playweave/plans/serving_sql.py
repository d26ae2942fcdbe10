"""Reference SQL for the expected output of the serving jobs."""

from playweave.plans.common_sql import (
    ALL_PLAYS,
    ALS_RANKING,
    CONTENT_RANKING,
    LIKED_RANKING,
    MAX_SCALED_SCORE,
    MIN_MAX_SCALED_SCORE,
    TRACK_PLAYS,
    USER_TIERS,
    rank_by,
)
from playweave.plans.content_sql import ALL_CONTENT_NEIGHBOURS
from playweave.plans.factors_sql import ALL_NEIGHBOURS_FROM_FACTORS

EXPLAIN_REASONS = """
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY model)::INT AS reason_no,
    model, reason
FROM (
    SELECT request_id, 'als' AS model, 'Based on your listening history' AS reason
    FROM recommend_requests WHERE with_explanation AND user_id <> 0
    UNION ALL
    SELECT request_id, 'content', 'Matches your audio preferences'
    FROM recommend_requests WHERE with_explanation AND len(liked_track_ids) > 0)
"""

SIMILAR_ANSWERS_FROM_FACTORS = f"""
WITH calls AS (
    SELECT call_id, coalesce(n, 20) AS n, coalesce(model_type, 'als') AS model,
        CASE WHEN regexp_full_match(url_path, '/track/-?[0-9]+/similar')
            THEN try_cast(split_part(url_path, '/', 3) AS BIGINT) END AS track_id,
        CASE WHEN track_id IS NULL OR n < 1 THEN 422
            WHEN model NOT IN ('als', 'content') THEN 400 ELSE 200 END AS status_code
    FROM browse_calls WHERE regexp_full_match(url_path, '/track/[^/]+/similar')
), neighbours (model, track_id, place, similar_track_id, score) AS (
    SELECT 'als', * FROM ({ALL_NEIGHBOURS_FROM_FACTORS})
    UNION ALL SELECT 'content', * FROM ({ALL_CONTENT_NEIGHBOURS})
), entries AS (
    SELECT call_id, {rank_by("call_id", "place")}, similar_track_id, score, title, artist
    FROM calls JOIN neighbours USING (model, track_id)
    JOIN tracks t ON t.track_id = similar_track_id WHERE place <= n
)
SELECT call_id, coalesce(rank, 0) AS rank, status_code, track_id, similar_track_id, score, title,
    artist
FROM calls LEFT JOIN entries USING (call_id)
"""

SERVE_COLD_START_REQUESTS = f"""
WITH {ALL_PLAYS}, {TRACK_PLAYS}, calls AS (FROM browse_calls WHERE url_path = '/cold-start'),
entries AS (
    SELECT call_id, {rank_by("call_id", "total_plays DESC, track_id")}, track_id, total_plays
    FROM (
        FROM calls c JOIN track_plays t ON c.genre IS NULL OR c.genre = t.genre
        QUALIFY row_number()
            OVER (PARTITION BY call_id, artist ORDER BY total_plays DESC, track_id) <= 2)
    QUALIFY rank <= coalesce(n, 20)
)
SELECT call_id, coalesce(rank, 0) AS rank, track_id, total_plays
FROM calls LEFT JOIN entries USING (call_id)
"""

ANSWERS_FROM_FACTORS = f"""
WITH {ALL_PLAYS}, {USER_TIERS}, {CONTENT_RANKING}, {LIKED_RANKING}, {ALS_RANKING}, filled AS (
    SELECT request_id, nullif(r.user_id, 0) AS user_id, coalesce(n, 20)::BIGINT AS n,
        coalesce(model_type, 'ensemble') AS model, with_explanation,
        coalesce(len(liked_track_ids), 0) AS likes,
        coalesce(list_count(liked_track_ids), 0) AS real_likes,
        coalesce(history_rows, 0) AS history_rows
    FROM recommend_requests r LEFT JOIN activity a ON a.user_id = nullif(r.user_id, 0)
), asked AS (
    SELECT *, CASE WHEN n NOT BETWEEN 1 AND 100 OR real_likes < likes THEN 422
        WHEN model NOT IN ('ensemble', 'als', 'content') OR (model = 'als' AND user_id IS NULL)
            OR (model = 'content' AND likes + history_rows = 0) THEN 400
        ELSE 200 END AS status_code
    FROM filled JOIN tiers
        ON coalesce(nullif(likes, 0), history_rows) BETWEEN low AND high - 1
), accepted AS (FROM asked WHERE status_code = 200),
by_factors AS (
    SELECT a.*, rank, track_id, score FROM accepted a JOIN als_ranking USING (user_id)
    WHERE rank <= 2 * n
), by_content AS (
    SELECT a.*, rank, track_id, score FROM accepted a JOIN content_ranking USING (user_id)
    WHERE likes = 0 AND rank <= 2 * n
    UNION ALL
    SELECT a.*, rank, track_id, score FROM accepted a JOIN liked_ranking USING (request_id)
    WHERE rank <= 2 * n
), scored AS (
    SELECT request_id, n, track_id, round(als_weight * coalesce(als, 0)
            + content_weight * coalesce(sound, 0), 9) AS score,
        CASE WHEN with_explanation THEN als END AS als_score,
        CASE WHEN with_explanation THEN sound END AS content_score
    FROM (SELECT request_id, track_id, {MAX_SCALED_SCORE} AS als FROM by_factors
          WHERE model = 'ensemble' AND als_weight > 0 WINDOW w AS (PARTITION BY request_id))
    FULL JOIN (SELECT request_id, track_id, {MIN_MAX_SCALED_SCORE} AS sound FROM by_content
          WHERE model = 'ensemble' AND content_weight > 0 WINDOW w AS (PARTITION BY request_id))
        USING (request_id, track_id)
    JOIN accepted USING (request_id)
    UNION ALL SELECT request_id, n, track_id, score, NULL, NULL FROM by_factors WHERE model = 'als'
    UNION ALL SELECT request_id, n, track_id, score, NULL, NULL FROM by_content
    WHERE model = 'content'
), entries AS (
    SELECT *, {rank_by("request_id", "score DESC, track_id")} FROM scored QUALIFY rank <= n
)
SELECT request_id, coalesce(rank, 0) AS rank, status_code, track_id, score, als_score, content_score
FROM asked LEFT JOIN entries USING (request_id)
"""

RESPONSES_FROM_FACTORS = f"""
SELECT request_id, status_code, count(track_id)::INT AS list_length,
    coalesce(list(track_id ORDER BY rank) FILTER (rank > 0), []) AS track_ids
FROM ({ANSWERS_FROM_FACTORS}) GROUP BY request_id, status_code
"""
