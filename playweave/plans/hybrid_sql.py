"""Reference SQL for the output of the hybrid recommendation jobs."""

from playweave.plans.common_sql import (
    ALL_PLAYS,
    ALS_RANKING,
    CONTENT_RANKING,
    MAX_SCALED_SCORE,
    MIN_MAX_SCALED_SCORE,
    TRACK_PLAYS,
    USER_TIERS,
    rank_by,
)
from playweave.plans.popularity_sql import COLD_START_LISTS

# Blends scores using the relation ``weights``, which may hold several weight sets (mix) per user.
BLEND_RANKING = f"""{CONTENT_RANKING}, {ALS_RANKING}, blend_ranking AS (
    SELECT *, {rank_by("user_id, mix", "score DESC, track_id")}
    FROM (
        SELECT *, round(als_weight * coalesce(als_score, 0)
            + content_weight * coalesce(content_score, 0), 9) AS score
        FROM (
            SELECT user_id, mix, track_id, {MAX_SCALED_SCORE} AS als_score
            FROM als_ranking JOIN weights USING (user_id) WHERE rank <= 40 AND als_weight > 0
            WINDOW w AS (PARTITION BY user_id, mix))
        FULL JOIN (
            SELECT user_id, mix, track_id, {MIN_MAX_SCALED_SCORE} AS content_score
            FROM content_ranking JOIN weights USING (user_id)
            WHERE rank <= 40 AND content_weight > 0
            WINDOW w AS (PARTITION BY user_id, mix)) USING (user_id, mix, track_id)
        JOIN weights USING (user_id, mix))
)"""

HYBRID_RANKING = (
    f"{USER_TIERS}, weights AS (SELECT *, 0 AS mix FROM user_tiers), {BLEND_RANKING}"
)

HYBRID_LISTS_FROM_FACTORS = f"""
WITH {ALL_PLAYS}, {HYBRID_RANKING}
SELECT user_id, rank, tier, track_id, score, als_score, content_score
FROM blend_ranking WHERE rank <= 20
"""

CONTRIBUTIONS_FROM_FACTORS = f"""
WITH {ALL_PLAYS}, {HYBRID_RANKING}
SELECT tier, count(DISTINCT user_id) AS user_count, count(*) AS entries,
    count(*) - count(content_score) AS als_only, count(*) - count(als_score) AS content_only,
    count(als_score + content_score) AS both_models,
    avg(als_weight * coalesce(als_score, 0)) AS mean_als_share,
    avg(content_weight * coalesce(content_score, 0)) AS mean_content_share
FROM blend_ranking WHERE rank <= 20 GROUP BY tier
"""

FALLBACK_LISTS_FROM_FACTORS = f"""
WITH {ALL_PLAYS}, {HYBRID_RANKING}, offers AS (
    SELECT 1 AS choice, 'ensemble' AS source, user_id, rank, track_id FROM blend_ranking
    UNION ALL SELECT 2, 'content', user_id, rank, track_id FROM content_ranking
    UNION ALL SELECT 3, 'popular', user_id, rank, track_id
    FROM user_tiers, ({COLD_START_LISTS}) WHERE scope = 'all'
)
SELECT user_id, rank, tier, source, track_id FROM offers JOIN user_tiers USING (user_id)
WHERE rank <= 20 QUALIFY choice = min(choice) OVER (PARTITION BY user_id)
"""

NEW_USER_BLEND = f"""
WITH {ALL_PLAYS}, {USER_TIERS}, {TRACK_PLAYS}, {CONTENT_RANKING}, popular_ranking AS (
    SELECT *, {rank_by("user_id", "score DESC, track_id")}
    FROM (SELECT user_id, track_id, t.total_plays::DOUBLE AS score
          FROM user_tiers, track_plays t WHERE tier = 'new')
    ANTI JOIN plays USING (user_id, track_id)
), scored AS (
    SELECT *, round(8e-1 * coalesce(content_score, 0) + 2e-1 * coalesce(popularity_score, 0)
        + CASE WHEN content_score + popularity_score IS NULL THEN 0 ELSE 1e-1 END, 9) AS score
    FROM (
        SELECT user_id, track_id, {MIN_MAX_SCALED_SCORE} AS content_score
        FROM content_ranking JOIN user_tiers USING (user_id) WHERE rank <= 40 AND tier = 'new'
        WINDOW w AS (PARTITION BY user_id))
    FULL JOIN (
        SELECT user_id, track_id, {MAX_SCALED_SCORE} AS popularity_score
        FROM popular_ranking WHERE rank <= 40
        WINDOW w AS (PARTITION BY user_id)) USING (user_id, track_id)
)
SELECT user_id, {rank_by("user_id", "score DESC, track_id")},
    track_id, score, content_score, popularity_score
FROM scored QUALIFY rank <= 20
"""

ACTIVITY_TIER_WEIGHTS = f"""
WITH {ALL_PLAYS}, {USER_TIERS}
SELECT user_id, history_rows, tier, als_weight, content_weight, popularity_weight, diversity_weight
FROM user_tiers
"""
