"""Shared common table expressions (CTEs) used to build the jobs' SQL statements.

Most read a relation ``plays``, defined by ``ALL_PLAYS``, ``TRAIN_PLAYS_AND_TRUTH`` or
``HISTORY_AND_EVENTS``. Statements named ``*_FROM_FACTORS`` also require a saved model registered
as the views ``user_factors`` and ``item_factors``.
"""

from playweave.sources.schemas import AUDIO_FEATURES, SONG_FEATURES


def per_feature(template: str, features: tuple[str, ...] = AUDIO_FEATURES) -> str:
    """Render the template for each feature, filling in ``{name}`` and the 1-based ``{place}``."""
    return ", ".join(
        template.format(name=name, place=position)
        for position, name in enumerate(features, 1)
    )


def cosine(left: str, right: str) -> str:
    norm_product = (
        f"sqrt(list_dot_product({left}, {left}) * list_dot_product({right}, {right}))"
    )
    return f"coalesce(list_dot_product({left}, {right}) / nullif({norm_product}, 0), 0)"


def rank_by(partition_by: str, order_by: str) -> str:
    return f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by})::INT AS rank"


COUNTED_PLAYS = "greatest(coalesce(play_count, 1), 0)"
CONFIDENCE = f"""{COUNTED_PLAYS} * CASE WHEN isfinite(total_listen_time) AND total_listen_time >= 0
    THEN total_listen_time ELSE 180 END / 180"""
FINITE_VALUE = "CASE WHEN isfinite({name}) THEN {name} END AS {name}"
Z_SCORE = """coalesce(CASE WHEN min({name}) OVER () < max({name}) OVER ()
    THEN ({name} - avg({name}) OVER ()) / stddev_pop({name}) OVER () END, 0)"""
MIN_MAX_SCALED = """coalesce(({name} - min({name}) OVER ())
    / nullif(max({name}) OVER () - min({name}) OVER (), 0), 0)"""
WEIGHTED_MEAN = """coalesce(sum(weight * vector[{place}])
    / nullif(sum(weight) FILTER (vector IS NOT NULL), 0), 0)"""
UNWEIGHTED_MEAN = "coalesce(avg(vector[{place}]), 0)"

ALL_PLAYS = "plays AS (SELECT * FROM listening_history)"

TIME_SPLIT = """time_split AS (
    SELECT *, CASE WHEN played_at > cutoff THEN 'test' ELSE 'train' END AS split
    FROM listening_history, (
        SELECT min(played_at) AS cutoff FROM (
            SELECT played_at FROM listening_history WHERE played_at IS NOT NULL
            QUALIFY 5 * count(*) OVER (ORDER BY played_at) >= 4 * count(*) OVER ()))
)"""

TRAIN_PLAYS_AND_TRUTH = f"""{TIME_SPLIT},
plays AS (SELECT * FROM time_split WHERE split = 'train'),
truth AS (SELECT DISTINCT user_id, track_id FROM time_split WHERE split = 'test')"""

EVENT_PLAYS = """events_once AS (
    SELECT DISTINCT event_id, user_id, track_id, 1::BIGINT AS play_count,
        listen_seconds AS total_listen_time, coalesce(played_at, received_at) AS played_at,
        received_at
    FROM feedback_events
), event_plays AS (
    SELECT * FROM events_once WHERE user_id IS NOT NULL AND track_id IS NOT NULL
)"""

HISTORY_AND_EVENTS = f"""{EVENT_PLAYS},
plays AS (FROM listening_history UNION ALL BY NAME FROM event_plays)"""

USER_TIERS = f"""activity AS (
    SELECT user_id, coalesce(history_rows, 0) AS history_rows,
        coalesce(total_plays, 0)::BIGINT AS total_plays
    FROM (SELECT user_id, count(*) AS history_rows, sum({COUNTED_PLAYS}) AS total_plays
          FROM plays GROUP BY user_id)
    FULL JOIN app_users USING (user_id)
), tiers (tier, low, high, als_weight, content_weight, popularity_weight, diversity_weight) AS (
    VALUES ('new', 0, 5, 0e0, 8e-1, 2e-1, 0e0), ('regular', 5, 50, 7e-1, 2e-1, 0e0, 1e-1),
        ('active', 50, 9223372036854775807, 9e-1, 0e0, 0e0, 1e-1)
), user_tiers AS (
    SELECT * FROM activity JOIN tiers ON history_rows >= low AND history_rows < high
)"""

TRACK_PLAYS = f"""track_plays AS (
    SELECT track_id, artist, genre, coalesce(summed, 0)::BIGINT AS total_plays,
        row_number() OVER (ORDER BY coalesce(summed, 0) DESC, track_id)
            > ceil(count(*) OVER () / 5) AS in_tail
    FROM tracks
    LEFT JOIN (SELECT track_id, sum({COUNTED_PLAYS}) AS summed FROM plays GROUP BY track_id)
    USING (track_id)
)"""

TRACK_VECTORS = f"""track_vectors AS MATERIALIZED (
    SELECT track_id, [{per_feature(Z_SCORE)}] AS vector
    FROM (SELECT track_id, {per_feature(FINITE_VALUE)} FROM tracks)
)"""

SONG_VECTORS = f"""song_vectors AS MATERIALIZED (
    SELECT song_id, genre, [{per_feature(MIN_MAX_SCALED, SONG_FEATURES)}] AS vector
    FROM (SELECT song_id, genre, {per_feature(FINITE_VALUE, SONG_FEATURES)} FROM songs)
)"""

SONG_LABELS = """song_labels AS (
    SELECT song_id, genre, concat(title, ' by ', artist, ' (', genre, ')') AS label FROM songs
)"""

RECENT_ROWS = """recent AS (
    SELECT *, row_number() OVER (PARTITION BY user_id
        ORDER BY last_played DESC NULLS LAST, song_id, play_count DESC NULLS LAST)::INT AS recency
    FROM interactions
)"""

USER_PROFILES = f"""{TRACK_VECTORS}, profiles AS MATERIALIZED (
    SELECT user_id, count(DISTINCT track_id) FILTER (vector IS NOT NULL) AS known_tracks,
        coalesce(sum(weight) FILTER (vector IS NOT NULL), 0)::BIGINT AS total_weight,
        [{per_feature(WEIGHTED_MEAN)}] AS taste
    FROM (SELECT user_id, track_id, {COUNTED_PLAYS} AS weight FROM plays)
    LEFT JOIN track_vectors USING (track_id) GROUP BY user_id
)"""

LIKED_PROFILES = f"""liked AS (
    SELECT DISTINCT request_id, unnest(liked_track_ids) AS track_id FROM recommend_requests
), liked_profiles AS MATERIALIZED (
    SELECT request_id, count(vector) AS known_tracks, [{per_feature(UNWEIGHTED_MEAN)}] AS taste
    FROM liked LEFT JOIN track_vectors USING (track_id) GROUP BY request_id
)"""

TASTE_SCORE = f"round({cosine('taste', 'vector')}, 9) AS score"

CONTENT_RANKING = f"""{USER_PROFILES}, content_ranking AS (
    SELECT user_id, {rank_by("user_id", "score DESC, track_id")}, track_id, score
    FROM (SELECT user_id, track_id, {TASTE_SCORE} FROM profiles, track_vectors)
    ANTI JOIN plays USING (user_id, track_id)
)"""

LIKED_RANKING = f"""{LIKED_PROFILES}, liked_ranking AS (
    SELECT request_id, {rank_by("request_id", "score DESC, track_id")}, track_id, score
    FROM (SELECT request_id, track_id, {TASTE_SCORE} FROM liked_profiles, track_vectors)
    ANTI JOIN liked USING (request_id, track_id)
)"""

FACTOR_SCORES = """factor_scores AS (
    SELECT user_id, item_id,
        round(list_dot_product(u.vector::DOUBLE[], i.vector::DOUBLE[]), 9) AS score
    FROM user_factors u, item_factors i
)"""

ALS_RANKING = f"""{FACTOR_SCORES}, als_ranking AS (
    SELECT user_id, {rank_by("user_id", "score DESC, track_id")}, track_id, score
    FROM (SELECT user_id, item_id AS track_id, score FROM factor_scores)
    ANTI JOIN plays USING (user_id, track_id)
)"""

# Both expressions normalize scores over a window named w, which the query must define.
MAX_SCALED_SCORE = (
    "CASE WHEN max(score) OVER w > 0 THEN score / max(score) OVER w ELSE score END"
)
MIN_MAX_SCALED_SCORE = """CASE WHEN max(score) OVER w <= 0 THEN score
    WHEN max(score) OVER w = min(score) OVER w THEN 1
    ELSE (score - min(score) OVER w) / (max(score) OVER w - min(score) OVER w) END"""
