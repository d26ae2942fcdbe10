"""Reference SQL for the expected output of the listener jobs."""

from playweave.plans.common_sql import RECENT_ROWS, SONG_LABELS, rank_by

PROFILE_ROWS = f"""{RECENT_ROWS}, {SONG_LABELS}, shown AS (
    SELECT user_id, recency, song_id, play_count, last_played, genre,
        coalesce(label, song_id) AS label
    FROM recent LEFT JOIN song_labels USING (song_id) WHERE recency <= 50
)"""

RECENT_HISTORY = f"""
WITH {PROFILE_ROWS}
SELECT user_id, recency AS rank, song_id, play_count, last_played, genre, label
FROM shown WHERE recency <= 10
"""

GENRE_DISTRIBUTION = f"""
WITH {PROFILE_ROWS}
SELECT user_id, genre, count(*) AS history_rows FROM shown WHERE genre IS NOT NULL GROUP BY ALL
"""

MOST_PLAYED_SONGS = f"""
WITH {PROFILE_ROWS}
SELECT user_id, {rank_by("user_id", "play_count DESC, recency")}, song_id, play_count, label
FROM shown WHERE play_count IS NOT NULL QUALIFY rank <= 10
"""

LISTENER_PROFILE_REPORT = f"""
WITH {PROFILE_ROWS}
SELECT * FROM (
    SELECT user_id, count(*) AS history_rows, count(DISTINCT song_id) AS unique_songs,
        coalesce(sum(play_count), 0)::BIGINT AS total_plays, avg(play_count) AS mean_plays
    FROM shown GROUP BY user_id)
LEFT JOIN (
    SELECT user_id, first(genre ORDER BY history_rows DESC, genre) AS top_genre
    FROM ({GENRE_DISTRIBUTION}) GROUP BY user_id) USING (user_id)
LEFT JOIN (
    SELECT user_id, song_id AS top_song_id FROM ({MOST_PLAYED_SONGS}) WHERE rank = 1
) USING (user_id)
"""

PREFERENCE_CANDIDATES = """
WITH matches AS (
    SELECT user_id, song_id
    FROM listeners JOIN songs ON list_contains(string_split(favorite_genres, ','), genre)
    WHERE CASE energy_preference WHEN 'low' THEN energy < 5e-1
        WHEN 'high' THEN energy > 7e-1 AND NOT isnan(energy) ELSE true END
)
SELECT *, false AS is_fallback FROM matches
UNION ALL
SELECT user_id, song_id, true FROM (FROM listeners ANTI JOIN matches USING (user_id)), songs
"""
