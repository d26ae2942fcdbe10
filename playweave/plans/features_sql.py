"""Reference SQL for the output of the feature scaling and taste profile jobs."""

from playweave.plans.common_sql import (
    ALL_PLAYS,
    FINITE_VALUE,
    LIKED_PROFILES,
    SONG_VECTORS,
    TRACK_VECTORS,
    USER_PROFILES,
    per_feature,
)
from playweave.sources.schemas import AUDIO_FEATURES, SONG_FEATURES

FEATURE_STATISTICS = " UNION ALL ".join(f"""
    SELECT '{name}' AS feature, count(v) AS present_count, count(*) - count(v) AS missing_count,
        count(*) FILTER (v NOT BETWEEN {"60 AND 200" if name == "tempo" else "0 AND 1"})
            AS out_of_range_count,
        avg(v) AS mean_value, stddev_pop(v) AS std_value, min(v) AS min_value, max(v) AS max_value
    FROM (SELECT CASE WHEN isfinite({name}) THEN {name} END AS v FROM tracks)
    """ for name in AUDIO_FEATURES)

STANDARDIZE_FEATURES = f"""
WITH {TRACK_VECTORS}
SELECT track_id, {per_feature("vector[{place}] AS {name}_z")} FROM track_vectors
"""

NORMALIZE_SONG_FEATURES = f"""
WITH {SONG_VECTORS}
SELECT song_id, genre, {per_feature("vector[{place}] AS {name}_norm", SONG_FEATURES)}
FROM song_vectors
"""

CONTENT_SAVE_LOAD = f"""
SELECT track_id, {per_feature("round(coalesce({name}, avg({name}) OVER ()), 9) AS {name}")}
FROM (SELECT track_id, {per_feature(FINITE_VALUE)} FROM tracks)
"""

TASTE_PROFILES = f"""
WITH {ALL_PLAYS}, {USER_PROFILES}
SELECT user_id, coalesce(known_tracks, 0) AS known_tracks,
    coalesce(total_weight, 0) AS total_weight,
    {per_feature("coalesce(taste[{place}], 0) AS {name}")}
FROM profiles FULL JOIN app_users USING (user_id)
"""

RECENCY_TASTE_PROFILES = f"""
WITH {TRACK_VECTORS}, weighted AS (
    SELECT user_id, played_at, vector, coalesce(play_count, 1) * pow(5e-1,
        (epoch_us(max(played_at) OVER (PARTITION BY user_id)) - epoch_us(played_at)) / 864e8 / 30
    ) AS weight
    FROM listening_history JOIN track_vectors USING (track_id)
    WHERE played_at IS NOT NULL AND coalesce(play_count, 1) > 0
)
SELECT user_id, count(*) AS counted_rows, max(played_at) AS newest_play,
    sum(weight) AS total_weight,
    {per_feature("sum(weight * vector[{place}]) / sum(weight) AS {name}")}
FROM weighted GROUP BY user_id
"""

LIKED_TRACK_PROFILES = f"""
WITH {TRACK_VECTORS}, {LIKED_PROFILES}
SELECT request_id, len(liked_track_ids) AS liked_count, known_tracks,
    {per_feature("taste[{place}] AS {name}")}
FROM liked_profiles JOIN recommend_requests USING (request_id)
"""
