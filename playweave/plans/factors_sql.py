"""Reference SQL for the output of the matrix factorization jobs, given the factor vectors."""

from playweave.plans.common_sql import (
    ALL_PLAYS,
    ALS_RANKING,
    FACTOR_SCORES,
    cosine,
    rank_by,
)

ALL_CANDIDATES_FROM_FACTORS = (
    f"WITH {ALL_PLAYS}, {ALS_RANKING} SELECT * FROM als_ranking"
)

UNHEARD_LISTS_FROM_FACTORS = f"{ALL_CANDIDATES_FROM_FACTORS} WHERE rank <= 20"

EXPLANATIONS_FROM_FACTORS = f"""
WITH lists AS ({UNHEARD_LISTS_FROM_FACTORS}), played AS (
    SELECT DISTINCT user_id, track_id FROM listening_history WHERE coalesce(play_count, 1) > 0
), reasons AS (
    SELECT user_id, rank, p.track_id AS because_track_id,
        round({cosine("a.vector::DOUBLE[]", "b.vector::DOUBLE[]")}, 9) AS similarity
    FROM lists l JOIN played p USING (user_id)
    JOIN item_factors a ON a.item_id = l.track_id JOIN item_factors b ON b.item_id = p.track_id
    QUALIFY row_number()
        OVER (PARTITION BY user_id, rank ORDER BY similarity DESC, because_track_id) = 1
), shared AS (
    SELECT a.track_id, b.track_id AS because_track_id, count(*) AS listeners
    FROM played a JOIN played b USING (user_id) GROUP BY ALL
)
SELECT user_id, rank, track_id, because_track_id, similarity,
    CASE WHEN similarity IS NOT NULL THEN coalesce(listeners, 0) END AS shared_listeners
FROM lists LEFT JOIN reasons USING (user_id, rank)
LEFT JOIN shared USING (track_id, because_track_id)
"""

UNFILTERED_LISTS_FROM_FACTORS = f"""
WITH {FACTOR_SCORES}
SELECT user_id, {rank_by("user_id", "score DESC, item_id")}, item_id AS track_id, score,
    EXISTS (FROM listening_history h WHERE h.user_id = s.user_id AND h.track_id = item_id) AS heard
FROM factor_scores s
WHERE user_id IN (SELECT user_id FROM recommend_requests WHERE user_id <> 0) QUALIFY rank <= 20
"""

ALL_NEIGHBOURS_FROM_FACTORS = f"""
SELECT item_id, {rank_by("item_id", "score DESC, similar_id")}, similar_id, score
FROM (
    SELECT a.item_id, b.item_id AS similar_id,
        round({cosine("a.vector::DOUBLE[]", "b.vector::DOUBLE[]")}, 9) AS score
    FROM item_factors a, item_factors b WHERE a.item_id <> b.item_id)
"""

SIMILAR_TRACKS_FROM_FACTORS = f"""
SELECT item_id AS track_id, rank, similar_id AS similar_track_id, score, title, artist
FROM ({ALL_NEIGHBOURS_FROM_FACTORS}) JOIN tracks t ON t.track_id = similar_id WHERE rank <= 20
"""

LOOKUP_FROM_FACTORS = """
SELECT 'user' AS side, user_id AS entity_id,
    user_id IN (SELECT user_id FROM listening_history) AS trained, vector AS factors
FROM app_users LEFT JOIN user_factors USING (user_id)
UNION ALL
SELECT 'track', track_id, track_id IN (SELECT track_id FROM listening_history), vector
FROM tracks LEFT JOIN item_factors ON item_id = track_id
"""

ALL_EMBEDDING_NEIGHBOURS = f"""
WITH item_factors AS (
    SELECT vec_id AS item_id, embedding AS vector FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
)
SELECT item_id AS vec_id, rank, similar_id AS similar_vec_id, score
FROM ({ALL_NEIGHBOURS_FROM_FACTORS})
"""

EMBEDDING_NEIGHBOURS = f"{ALL_EMBEDDING_NEIGHBOURS} WHERE rank <= 20"
