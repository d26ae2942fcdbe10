"""Reference SQL for the expected output of the popularity jobs."""

from playweave.plans.common_sql import ALL_PLAYS, COUNTED_PLAYS, TRACK_PLAYS, rank_by

POPULAR_SONGS = """
SELECT row_number() OVER (ORDER BY total_plays DESC, song_id)::INT AS rank, song_id, total_plays,
    CASE WHEN max(total_plays) OVER () > 0 THEN total_plays / max(total_plays) OVER () ELSE 0 END
        AS popularity_score
FROM (SELECT song_id, sum(coalesce(play_count, 0))::BIGINT AS total_plays
      FROM interactions GROUP BY song_id)
QUALIFY rank <= 100
"""

COLD_START_LISTS = f"""
WITH {ALL_PLAYS}, {TRACK_PLAYS}, entrants AS (
    SELECT 'all' AS scope, '' AS genre, track_id, artist, total_plays FROM track_plays
    UNION ALL
    SELECT 'genre', genre, track_id, artist, total_plays FROM track_plays WHERE genre IS NOT NULL
)
SELECT scope, genre, {rank_by("scope, genre", "total_plays DESC, track_id")},
    track_id, artist, total_plays
FROM (
    FROM entrants QUALIFY row_number()
        OVER (PARTITION BY scope, genre, artist ORDER BY total_plays DESC, track_id) <= 2)
QUALIFY rank <= 20
"""

DAILY_POPULARITY_REFRESH = f"""
WITH daily AS (
    SELECT played_at::DATE AS own_date, track_id, sum({COUNTED_PLAYS}) AS plays
    FROM listening_history WHERE played_at IS NOT NULL GROUP BY ALL
), totals AS (
    SELECT play_date, track_id, sum(plays)::BIGINT AS total_plays,
        coalesce(sum(plays) FILTER (own_date = play_date), 0)::BIGINT AS day_plays
    FROM (SELECT DISTINCT own_date AS play_date FROM daily) JOIN daily ON own_date <= play_date
    GROUP BY play_date, track_id
)
SELECT play_date, {rank_by("play_date", "total_plays DESC, track_id")},
    track_id, total_plays, day_plays
FROM totals QUALIFY rank <= 100
"""

EXACT_TRACK_TOTALS = f"""
SELECT track_id, sum({COUNTED_PLAYS})::BIGINT AS total_plays
FROM listening_history GROUP BY track_id
"""
