"""SQL queries for the expected output of the tuning jobs, given the model factors."""

from playweave.plans.common_sql import (
    CONFIDENCE,
    FACTOR_SCORES,
    TRAIN_PLAYS_AND_TRUTH,
    USER_TIERS,
)
from playweave.plans.hybrid_sql import BLEND_RANKING

LOSS_FROM_FACTORS = f"""
WITH {FACTOR_SCORES}, positive AS (
    SELECT user_id, track_id AS item_id, sum({CONFIDENCE}) AS r
    FROM listening_history GROUP BY ALL HAVING r > 0
), penalty AS (
    SELECT 1e-2 * sum(list_dot_product(u.vector::DOUBLE[], u.vector::DOUBLE[])
        + list_dot_product(i.vector::DOUBLE[], i.vector::DOUBLE[])) AS total
    FROM positive JOIN user_factors u USING (user_id) JOIN item_factors i USING (item_id)
)
SELECT fit_error, fit_error + (SELECT total FROM penalty) AS objective, zero_error
FROM (
    SELECT sum((1 + 40 * coalesce(r, 0)) * pow((r IS NOT NULL)::INT - score, 2)) AS fit_error,
        sum(1 + 40 * r) AS zero_error
    FROM factor_scores LEFT JOIN positive USING (user_id, item_id))
"""

BLEND_TRIALS_FROM_FACTORS = f"""
WITH {TRAIN_PLAYS_AND_TRUTH}, {USER_TIERS}, weights AS (
    SELECT user_id, tier, mix, mix / 100 AS als_weight, 1 - mix / 100 AS content_weight
    FROM user_tiers, (VALUES (0), (25), (50), (75), (100)) mixes (mix) WHERE history_rows > 0
), {BLEND_RANKING}, gains AS (
    SELECT user_id, mix, sum(1 / log2(rank + 1)) AS gain
    FROM blend_ranking JOIN truth USING (user_id, track_id) WHERE rank <= 20 GROUP BY ALL
), ideals AS (
    SELECT user_id,
        list_sum(list_transform(range(least(20, count(*))), lambda r: 1 / log2(r + 2))) AS ideal
    FROM truth GROUP BY user_id
)
SELECT *,
    row_number() OVER (PARTITION BY tier ORDER BY round(ndcg_at_20, 12) DESC, als_percent) = 1
        AS is_best
FROM (
    SELECT tier, mix AS als_percent, count(*) AS test_users,
        avg(coalesce(gain, 0) / ideal) AS ndcg_at_20
    FROM weights JOIN ideals USING (user_id) LEFT JOIN gains USING (user_id, mix) GROUP BY ALL)
"""
