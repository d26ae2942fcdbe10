"""Reference SQL for the expected output of the ingestion jobs."""

SETUP_TRAINER_STORE = """
WITH leader AS (
    SELECT song_id, sum(coalesce(play_count, 0))::BIGINT AS plays
    FROM interactions GROUP BY song_id ORDER BY plays DESC, song_id LIMIT 1
), sizes AS (
    SELECT (SELECT count(*) FROM songs) AS song_rows,
        (SELECT count(*) FROM listeners) AS listener_rows,
        (SELECT count(*) FROM interactions) AS interaction_rows
)
SELECT *, interaction_rows / nullif(listener_rows, 0) AS rows_per_listener,
    (SELECT song_id FROM leader) AS top_song_id, (SELECT plays FROM leader) AS top_song_plays
FROM sizes
"""

VALIDATE_SERVICE_STORE = """
SELECT 'app_users' AS table_name, user_id AS row_id, 'username_too_long' AS rule
FROM app_users WHERE length(username) > 100
UNION ALL SELECT 'app_users', user_id, 'username_repeated'
FROM app_users QUALIFY count(*) OVER (PARTITION BY username) > 1
UNION ALL SELECT 'tracks', track_id, 'title_too_long' FROM tracks WHERE length(title) > 200
UNION ALL SELECT 'tracks', track_id, 'artist_too_long' FROM tracks WHERE length(artist) > 200
UNION ALL SELECT 'tracks', track_id, 'genre_too_long' FROM tracks WHERE length(genre) > 50
UNION ALL SELECT 'listening_history', history_id, 'unknown_user'
FROM listening_history ANTI JOIN app_users USING (user_id)
UNION ALL SELECT 'listening_history', history_id, 'unknown_track'
FROM listening_history ANTI JOIN tracks USING (track_id)
"""

UNIFY_STORES = """
SELECT 'service' AS source, h.user_id::VARCHAR AS user_key, h.track_id::VARCHAR AS item_key,
    coalesce(play_count, 1) AS play_count, total_listen_time AS listen_seconds, played_at,
    u.user_id IS NOT NULL AS known_user, title, artist, genre
FROM listening_history h
LEFT JOIN app_users u ON u.user_id = h.user_id LEFT JOIN tracks t ON t.track_id = h.track_id
UNION ALL
SELECT 'trainer', i.user_id, i.song_id, play_count, NULL, last_played,
    l.user_id IS NOT NULL, title, artist, genre
FROM interactions i
LEFT JOIN listeners l ON l.user_id = i.user_id LEFT JOIN songs s ON s.song_id = i.song_id
"""
