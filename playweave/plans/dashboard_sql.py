"""Reference SQL for the output of the dashboard jobs."""

from playweave.plans.common_sql import (
    FACTOR_SCORES,
    UNWEIGHTED_MEAN,
    RECENT_ROWS,
    MAX_SCALED_SCORE,
    MIN_MAX_SCALED_SCORE,
    SONG_LABELS,
    SONG_VECTORS,
    TASTE_SCORE,
    cosine,
    per_feature,
    rank_by,
)
from playweave.plans.factors_sql import ALL_NEIGHBOURS_FROM_FACTORS
from playweave.plans.popularity_sql import POPULAR_SONGS
from playweave.sources.schemas import SONG_FEATURES

SONG_CONTENT_RECOMMEND = f"""
WITH {SONG_VECTORS}, {RECENT_ROWS}, profiles AS MATERIALIZED (
    SELECT user_id, [{per_feature(UNWEIGHTED_MEAN, SONG_FEATURES)}] AS taste
    FROM (SELECT DISTINCT user_id, song_id FROM recent WHERE recency <= 10)
    LEFT JOIN song_vectors USING (song_id) GROUP BY user_id
)
SELECT user_id, {rank_by("user_id", "score DESC, song_id")}, song_id, score
FROM (SELECT user_id, song_id, {TASTE_SCORE} FROM profiles, song_vectors)
ANTI JOIN interactions USING (user_id, song_id) QUALIFY rank <= 20
"""

DASHBOARD_SIMILAR_SONGS = f"""
WITH {SONG_VECTORS}, {SONG_LABELS}, ranked AS (
    SELECT song_id, {rank_by("song_id", "similarity DESC, similar_song_id")},
        similar_song_id, similarity
    FROM (
        SELECT a.song_id, b.song_id AS similar_song_id,
            round({cosine("a.vector", "b.vector")}, 9) AS similarity
        FROM song_vectors a JOIN song_vectors b ON a.genre = b.genre AND a.song_id <> b.song_id)
    WHERE similarity >= 7e-1 QUALIFY rank <= 10
)
SELECT ranked.*, label FROM ranked JOIN song_labels l ON l.song_id = similar_song_id
"""

SIMILAR_SONGS_FROM_FACTORS = f"""
WITH {SONG_LABELS}
SELECT item_id AS song_id, rank, similar_id AS similar_song_id, score AS similarity,
    coalesce(label, similar_id) AS label
FROM ({ALL_NEIGHBOURS_FROM_FACTORS}) LEFT JOIN song_labels l ON l.song_id = similar_id
WHERE rank <= 10
"""

BLEND_CANDIDATES_FROM_FACTORS = f"""
WITH {FACTOR_SCORES}, audience AS (
    SELECT user_id, count(song_id) AS history_rows,
        CASE WHEN history_rows = 0 THEN [0e0, 7e-1, 3e-1]
            WHEN history_rows < 5 THEN [0e0, 5e-1, 5e-1] ELSE [6e-1, 3e-1, 1e-1] END AS weights
    FROM listeners FULL JOIN interactions USING (user_id) GROUP BY user_id
), by_factors AS (
    SELECT *, {rank_by("user_id", "score DESC, song_id")}
    FROM (SELECT user_id, item_id AS song_id, score
          FROM factor_scores JOIN audience USING (user_id) WHERE history_rows >= 5)
    ANTI JOIN interactions USING (user_id, song_id) QUALIFY rank <= 20
), by_plays AS (
    FROM (SELECT user_id, song_id, popularity_score FROM audience, ({POPULAR_SONGS}))
    ANTI JOIN interactions USING (user_id, song_id)
)
SELECT user_id, history_rows, song_id,
    round(weights[1] * coalesce(als_score, 0) + weights[2] * coalesce(content_score, 0)
        + weights[3] * coalesce(popularity_score, 0), 9) AS score,
    als_score, content_score, popularity_score
FROM (SELECT user_id, song_id, {MAX_SCALED_SCORE} AS als_score
      FROM by_factors WINDOW w AS (PARTITION BY user_id))
FULL JOIN (SELECT user_id, song_id, {MIN_MAX_SCALED_SCORE} AS content_score
           FROM ({SONG_CONTENT_RECOMMEND}) WINDOW w AS (PARTITION BY user_id))
    USING (user_id, song_id)
FULL JOIN by_plays USING (user_id, song_id)
JOIN audience USING (user_id)
"""

THREE_WAY_LISTS_FROM_FACTORS = f"""
SELECT user_id, {rank_by("user_id", "score DESC, song_id")}, * EXCLUDE (user_id)
FROM ({BLEND_CANDIDATES_FROM_FACTORS}) QUALIFY rank <= 10
"""
