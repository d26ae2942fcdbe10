"""Small test tables covering edge cases. All names, texts and invalid values are synthetic."""

import random
from datetime import datetime, timedelta

NAN, INF = float("nan"), float("inf")
GENRES = ["pop", "pop", "Pop", "folk", " folk", "", None]
TRAFFIC_START = datetime(2026, 1, 1)
# This hour does not exist in the test session's time zone (daylight saving gap).
DST_GAP_TIME = datetime(2025, 3, 9, 2, 30)

POPULAR_TRACK_ID = 7
TRACK_IDS = [-4, 0, *range(1, 126), 2**31 + 5, 2**62 + 1, 2**62 + 2]
DELETED_TRACK_IDS = [900, 901, 2**40]
SHARED_ACCOUNT, HEARD_ALL, HEARD_ALL_BUT_TWO, ONLY_DELETED, ONLY_SKIPS, LATE_JOINER = (
    range(3, 9)
)
USER_IDS = [-2, 0, *range(1, 48), 2**31 + 9, 2**62 + 1]
USER_IDS_WITHOUT_HISTORY = [1, 2]
DELETED_USER_ID = 700
HISTORY_LENGTHS = {9: 1, 10: 4, 11: 5, 12: 49, 13: 50, SHARED_ACCOUNT: 300}

# The last two IDs sort in opposite orders by UTF-8 bytes and by UTF-16 code units.
SONG_IDS = [f"s{i}" for i in range(130)] + ["", "S1", "s～", "s\U0001f3b5"]
LISTENER_IDS = [f"u{i}" for i in range(36)] + ["", "U1", "ü1"]


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(11)
    requests = _generate_requests(rng)
    return {
        "app_users": _generate_app_users(),
        "tracks": _generate_tracks(rng),
        "listening_history": _generate_history(rng),
        "songs": _generate_songs(rng),
        "listeners": _generate_listeners(rng),
        "interactions": _generate_interactions(rng),
        "recommend_requests": requests,
        "feedback_events": _generate_events(rng, requests),
        "request_log": _generate_request_log(rng),
        "embeddings": _generate_embeddings(rng),
        "browse_calls": _generate_browse_calls(rng),
    }


def _generate_features(rng: random.Random, count: int) -> list:
    """Generate audio features. About a third of the vectors are identical and some are all null."""
    draw = rng.random()
    if draw < 0.33:
        return [0.25, 0.5, 0.7, 0.125, 0.5, 120.0, 0.5, 0.25][:count]
    if draw < 0.38:
        return [None] * count
    values = [rng.uniform(55, 205) if i == 5 else rng.random() for i in range(count)]
    if draw < 0.65:
        values[rng.choice([2, rng.randrange(count)])] = rng.choice(
            [None, NAN, INF, -INF, 0.5]
        )
    return values


def _generate_app_users() -> list[tuple]:
    names = {
        1: "twin",
        2: "twin",
        3: "Twin",
        4: "x" * 101,
        5: "\U0001f3b5" * 100,
        6: "",
    }
    return [(user, names.get(user, f"user{user}"), None) for user in USER_IDS]


def _generate_tracks(rng: random.Random) -> list[tuple]:
    long_texts = {
        1: ("t" * 201, "a" * 201, "g" * 51),
        2: ("t" * 200, " " * 201, "g" * 50),
    }
    rows = []
    for track in TRACK_IDS:
        texts = (
            f"Track {track}",
            rng.choice([*"ABCDEFGHIJKLMNa", ""]),
            rng.choice(GENRES),
        )
        recent_time = TRAFFIC_START + timedelta(microseconds=track % 3 - 1)
        created_at = (
            recent_time if track % 17 == 3 else None if track % 2 else DST_GAP_TIME
        )
        rows.append(
            (
                track,
                *long_texts.get(track, texts),
                *_generate_features(rng, 6),
                created_at,
            )
        )
    return rows


def _generate_history(rng: random.Random) -> list[tuple]:
    played_tracks = TRACK_IDS[:-8] + TRACK_IDS[-2:] + DELETED_TRACK_IDS
    history_overrides = {
        HEARD_ALL: played_tracks,
        HEARD_ALL_BUT_TWO: played_tracks[2:],
        ONLY_DELETED: DELETED_TRACK_IDS,
        **dict.fromkeys(USER_IDS_WITHOUT_HISTORY, []),
    }
    rows = []
    for user in [*USER_IDS, DELETED_USER_ID]:
        track_pool = [POPULAR_TRACK_ID] * 12 + played_tracks[user % 4 :: 4]
        length = (
            60
            if user == LATE_JOINER
            else HISTORY_LENGTHS.get(user, rng.randrange(2, 70))
        )
        for track in history_overrides.get(user, rng.choices(track_pool, k=length)):
            count = rng.choice(
                [0, -1] if user == ONLY_SKIPS else [1, 1, 2, 3, 9, None, 0, -3]
            )
            seconds = rng.choice(
                [rng.uniform(5, 400)] * 6 + [None, NAN, INF, -1.0, 0.0]
            )
            recent_time = datetime(2025, 3, 1) + timedelta(hours=rng.randrange(600))
            edge_times = [
                None,
                DST_GAP_TIME,
                datetime(1901, 5, 5, 1, 2, 3, 4),
                datetime(2150, 1, 1),
            ]
            time = rng.choice([recent_time] * 40 + edge_times)
            rows.append(
                (
                    user,
                    track,
                    count,
                    seconds,
                    edge_times[3] if user == LATE_JOINER else time,
                )
            )
    rng.shuffle(rows)
    return [(3 * i + 1, *row) for i, row in enumerate(rows)]


def _generate_songs(rng: random.Random) -> list[tuple]:
    return [
        (
            song,
            rng.choice([f"Song {song} ", f"Song {song}", None]),
            rng.choice(["A", "B", None]),
            "Album",
            rng.choice(GENRES),
            2020,
            200,
            *_generate_features(rng, 8),
        )
        for song in SONG_IDS
    ]


def _generate_listeners(rng: random.Random) -> list[tuple]:
    genre_preferences = [
        "pop",
        "pop,folk",
        "pop, folk",
        "pop,pop",
        "Pop,",
        "",
        ",",
        None,
        "polka",
    ]
    levels = ["low", "medium", "high", "HIGH", None]
    return [
        (user, genre_preferences[i % len(genre_preferences)], rng.choice(levels), 10)
        for i, user in enumerate(LISTENER_IDS)
    ]


def _generate_interactions(rng: random.Random) -> list[tuple]:
    lengths = {"u0": 0, "u1": 1, "u2": 4, "u3": 5}
    history_overrides = {"u4": [*SONG_IDS, "gone"], "u5": ["gone"], "u6": SONG_IDS[3:]}
    rows = []
    for i, user in enumerate([*LISTENER_IDS, "stranger"]):
        song_pool = ["s1"] * 10 + SONG_IDS[i % 3 :: 3] + ["gone"]
        for song in history_overrides.get(
            user, rng.choices(song_pool, k=lengths.get(user, rng.randrange(80)))
        ):
            time = rng.choice([datetime(2025, 6, rng.randrange(1, 9))] * 9 + [None])
            rows.append((user, song, rng.choice([1, 2, 3, 30, 0, -2, None]), time))
    return rows + rows[-40:] + [("silent", "s2", None, None)]


def _generate_requests(rng: random.Random) -> list[tuple]:
    likes = [None] * 8 + [
        [],
        [POPULAR_TRACK_ID],
        [5, 5, 6],
        [900],
        [5, None],
        [None],
        TRACK_IDS,
    ]
    likes += [TRACK_IDS[10:17], TRACK_IDS[20:75], [8] * 5]
    users = [*USER_IDS, *[SHARED_ACCOUNT] * 20, *[None] * 6, DELETED_USER_ID, 555]
    limits = [None, None, None, 1, 5, 20, 20, 100, 0, 101, -(2**31), 2**31 - 1]
    models = [None, None, "ensemble", "ensemble", "als", "content", "content", "ALS"]
    rows = []
    for request_id in range(220):
        time = TRAFFIC_START + timedelta(seconds=150 * rng.randrange(700))
        fields = [rng.choice(options) for options in (users, likes, limits, models)]
        rows.append((request_id, time, *fields, rng.choice([True, False, None])))
    end_time = TRAFFIC_START + timedelta(hours=40)
    for user, age in {801: 0, 802: 299, 803: 300, 20: 100}.items():
        rows.append(
            (len(rows), end_time - timedelta(seconds=age), user, None, None, None, None)
        )
    return rows + [(1000 + row[0], *row[1:]) for row in rows[:10]]


def _generate_events(rng: random.Random, requests: list[tuple]) -> list[tuple]:
    users = [*USER_IDS[:30], *[SHARED_ACCOUNT] * 15, None, 556]
    user_times = [
        (rng.choice(users), TRAFFIC_START + timedelta(seconds=50 * rng.randrange(2100)))
        for _ in range(600)
    ]
    for _, time, user, *_ in requests[:25]:
        offsets = rng.sample([-1e-6, 0, 1e-6, 150, 300 - 1e-6, 300], 3)
        user_times += [(user, time + timedelta(seconds=offset)) for offset in offsets]
    rows = [
        (
            event_id,
            user,
            rng.choice([*TRACK_IDS, *[POPULAR_TRACK_ID] * 60, None, None, 902]),
            rng.choice([rng.uniform(1, 300)] * 4 + [None, NAN, -INF, -1.0, 0.0]),
            rng.choice([None, "ensemble", "als", "content", "ALS", ""]),
            rng.choice([time] * 4 + [None, time - timedelta(days=9), DST_GAP_TIME]),
            time,
        )
        for event_id, (user, time) in enumerate(user_times)
    ]
    for track in TRACK_IDS[-8:]:
        rows.append((len(rows), HEARD_ALL, track, 30.0, None, None, TRAFFIC_START))
    rows_with_duplicates = rows + rng.sample(rows, 40) + rows[:1] * 200
    rng.shuffle(rows_with_duplicates)
    return rows_with_duplicates


def _generate_request_log(rng: random.Random) -> list[tuple]:
    paths = ["/recommend"] * 9 + [
        "/cold-start",
        "/feedback",
        "/Recommend",
        "/recommend\n",
        None,
    ]
    paths += [
        "/track/7/similar",
        "/track/x y/similar",
        "/track//similar",
        "/track/1/2/similar",
    ]
    paths += [
        "/track/7/similar\n",
        *(f"/track/{track}/similar" for track in (900, 12, 99999)),
    ]
    rows = [
        (
            rng.choice([TRAFFIC_START, DST_GAP_TIME])
            + timedelta(seconds=30 * rng.randrange(40)),
            "GET",
            rng.choice(paths),
            rng.choice([200, 200, 399, 400, 503, None]),
            rng.choice(
                [rng.expovariate(0.03)] * 9 + [10.0, 100.0, 0.0, -1.0, NAN, INF, None]
            ),
            rng.choice(["hot", "warm", "miss", "HOT", None]),
        )
        for _ in range(900)
    ]
    rows += [
        (TRAFFIC_START, "GET", "/health", 200, 1.0, None),
        (TRAFFIC_START, "GET", "/metrics", 200, None, None),
        (TRAFFIC_START, "GET", "/feedback", 200, 1e15, None),
    ]
    return [(i, *row) for i, row in enumerate(rows)]


def _generate_embeddings(rng: random.Random) -> list[tuple]:
    vectors = [[rng.gauss(0, 1) for _ in range(64)] for _ in range(150)]
    invalid = [[value, *vectors[0][1:]] for value in (None, NAN, INF)] + [
        None,
        [],
        [1.0] * 65,
    ]
    return list(enumerate(vectors + vectors[:1] * 30 + [[0.0] * 64] * 2 + invalid))


def _generate_browse_calls(rng: random.Random) -> list[tuple]:
    tracks = [
        *[POPULAR_TRACK_ID] * 6,
        "007",
        -4,
        12,
        124,
        900,
        99999,
        2**62 + 1,
        2**63,
        "x",
        "7.0",
    ]
    paths = [f"/track/{track}/similar" for track in tracks] + ["/cold-start"] * 12
    paths += [None, "/cold-start/", "/track//similar"]
    limits = [None, None, 1, 5, 20, 300, 0, -1, 2**31 - 1]
    models = [None, "als", "content", "content", "ALS", ""]
    fields = (paths, limits, models, [*GENRES, None, "polka"])
    return [
        (call_id, TRAFFIC_START, *map(rng.choice, fields)) for call_id in range(300)
    ]
