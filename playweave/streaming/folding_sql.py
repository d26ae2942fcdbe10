"""Reference SQL for the fold-in recommendation lists after all input has been processed."""

from playweave.plans.common_sql import HISTORY_AND_EVENTS
from playweave.plans.hybrid_sql import HYBRID_RANKING

FOLDED_LISTS_FROM_FACTORS = f"""
WITH {HISTORY_AND_EVENTS}, {HYBRID_RANKING}
SELECT *, user_id IN (SELECT user_id FROM event_plays) AS refreshed
FROM (
    SELECT 'als' AS model_type, user_id, rank, track_id, score FROM als_ranking
    UNION ALL SELECT 'content', user_id, rank, track_id, score FROM content_ranking
    UNION ALL SELECT 'ensemble', user_id, rank, track_id, score FROM blend_ranking)
WHERE rank <= 20
"""
