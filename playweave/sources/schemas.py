"""Schemas and constraints for all input tables."""

from dataclasses import dataclass, field

AUDIO_FEATURES = (
    "acousticness",
    "danceability",
    "energy",
    "instrumentalness",
    "valence",
    "tempo",
)
SONG_FEATURES = (*AUDIO_FEATURES, "liveness", "speechiness")

# Expected range of each feature; tempo is in beats per minute.
FEATURE_RANGES = dict.fromkeys(SONG_FEATURES, (0.0, 1.0)) | {"tempo": (60.0, 200.0)}


@dataclass(frozen=True)
class TableSpec:
    """A table's name, column types and data quality constraints."""

    name: str
    columns: dict[str, str]
    key: str | None = None
    required: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    max_lengths: dict[str, int] = field(default_factory=dict)
    defaults: dict[str, int] = field(default_factory=dict)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


APP_USERS = TableSpec(
    "app_users",
    {"user_id": "bigint", "username": "string", "created_at": "timestamp_ntz"},
    key="user_id",
    required=("user_id", "username"),
    unique=("username",),
    max_lengths={"username": 100},
)
TRACKS = TableSpec(
    "tracks",
    {
        "track_id": "bigint",
        "title": "string",
        "artist": "string",
        "genre": "string",
        **dict.fromkeys(AUDIO_FEATURES, "double"),
        "created_at": "timestamp_ntz",
    },
    key="track_id",
    required=("track_id", "title", "artist"),
    max_lengths={"title": 200, "artist": 200, "genre": 50},
)
LISTENING_HISTORY = TableSpec(
    "listening_history",
    {
        "history_id": "bigint",
        "user_id": "bigint",
        "track_id": "bigint",
        "play_count": "bigint",
        "total_listen_time": "double",
        "played_at": "timestamp_ntz",
    },
    key="history_id",
    required=("history_id", "user_id", "track_id"),
    defaults={"play_count": 1},
)

SONGS = TableSpec(
    "songs",
    {
        "song_id": "string",
        "title": "string",
        "artist": "string",
        "album": "string",
        "genre": "string",
        "release_year": "bigint",
        "duration": "bigint",
        **dict.fromkeys(SONG_FEATURES, "double"),
    },
)
LISTENERS = TableSpec(
    "listeners",
    {
        "user_id": "string",
        "favorite_genres": "string",
        "energy_preference": "string",
        "avg_session_length": "bigint",
    },
)
INTERACTIONS = TableSpec(
    "interactions",
    {
        "user_id": "string",
        "song_id": "string",
        "play_count": "bigint",
        "last_played": "timestamp_ntz",
    },
)

TRACK_CSV = TableSpec("track_csv", {"record_id": "bigint", "csv_text": "string"})
GENRE_CSV = TableSpec("genre_csv", {"record_id": "bigint", "csv_text": "string"})
EMBEDDINGS = TableSpec("embeddings", {"vec_id": "bigint", "embedding": "array<float>"})

FEEDBACK_EVENTS = TableSpec(
    "feedback_events",
    {
        "event_id": "bigint",
        "user_id": "bigint",
        "track_id": "bigint",
        "listen_seconds": "double",
        "model_type": "string",
        "played_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
    },
)
RECOMMEND_REQUESTS = TableSpec(
    "recommend_requests",
    {
        "request_id": "bigint",
        "requested_at": "timestamp_ntz",
        "user_id": "bigint",
        "liked_track_ids": "array<bigint>",
        "n": "int",
        "model_type": "string",
        "with_explanation": "boolean",
    },
)
REQUEST_BODIES = TableSpec(
    "request_bodies",
    {"body_id": "bigint", "received_at": "timestamp_ntz", "body": "string"},
)
REQUEST_LOG = TableSpec(
    "request_log",
    {
        "log_id": "bigint",
        "logged_at": "timestamp_ntz",
        "http_method": "string",
        "url_path": "string",
        "status_code": "int",
        "duration_ms": "double",
        "cache_outcome": "string",
    },
)
BROWSE_CALLS = TableSpec(
    "browse_calls",
    {
        "call_id": "bigint",
        "called_at": "timestamp_ntz",
        "url_path": "string",
        "n": "int",
        "model_type": "string",
        "genre": "string",
    },
)
