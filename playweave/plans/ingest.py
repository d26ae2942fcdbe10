"""Jobs that ingest, validate and store raw data for downstream jobs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    min_by,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from playweave.operators.joins import union_by_name, with_totals
from playweave.operators.ranges import InteractionStore
from playweave.operators.unify import UnifiedStore
from playweave.operators.validation import (
    find_rule_violations,
    get_invalid_rows,
    require_integrity,
)
from playweave.plans.common import publish
from playweave.session import run_concurrently
from playweave.sources import archive, files
from playweave.sources.inputs import read_items, read_table
from playweave.sources.requests import parse_bodies
from playweave.sources.schemas import (
    APP_USERS,
    GENRE_CSV,
    INTERACTIONS,
    LISTENERS,
    LISTENING_HISTORY,
    RECOMMEND_REQUESTS,
    REQUEST_BODIES,
    SONGS,
    TRACK_CSV,
    TRACKS,
)
from playweave.sources.scratch import materialize, resolve_output_folder

SERVICE_TABLES = (APP_USERS, TRACKS, LISTENING_HISTORY)
TRAINER_TABLES = (LISTENERS, SONGS, INTERACTIONS)


def setup_trainer_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the trainer tables with a lookup-optimized layout and return a one-row summary.

    Listeners are range-partitioned and sorted by id, and songs by genre and id, so a large genre
    is split across files. Interactions are stored once, as an :class:`InteractionStore`.
    """
    folder = resolve_output_folder(spark, output_dir)
    listeners, songs, interactions = (
        read_table(spark, data_dir, spec) for spec in TRAINER_TABLES
    )

    def make_write_task(df: DataFrame, name: str, *sort_cols: str):
        return partial(
            publish, df.repartitionByRange(*sort_cols), folder, name, sort_cols
        )

    listeners, songs, interactions = run_concurrently(
        spark,
        make_write_task(listeners, LISTENERS.name, "user_id"),
        make_write_task(songs, SONGS.name, "genre", "song_id"),
        partial(
            InteractionStore(spark, f"{folder}/{INTERACTIONS.name}").replace,
            interactions,
        ),
    )
    song_totals = interactions.groupBy("song_id").agg(
        count("*").alias("rows"), zeroifnull(F.sum("play_count")).alias("plays")
    )
    summary = song_totals.agg(
        zeroifnull(F.sum("rows")).alias("interaction_rows"),
        min_by("song_id", struct(-col("plays"), "song_id")).alias("top_song_id"),
        F.max("plays").alias("top_song_plays"),
    )
    return with_totals(
        summary,
        songs.agg(count("*").alias("song_rows")),
        listeners.agg(count("*").alias("listener_rows")),
    ).select(
        "song_rows",
        "listener_rows",
        "interaction_rows",
        try_divide("interaction_rows", "listener_rows").alias("rows_per_listener"),
        "top_song_id",
        "top_song_plays",
    )


def import_catalog_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse an archive's CSV records into a typed catalog and return each record's import status.

    Reads ``tracks.csv`` and ``genres.csv`` if present in ``data_dir``, otherwise the ``track_csv``
    and ``genre_csv`` tables. Writes ``catalog`` and ``rejected_records``.
    """
    folder = resolve_output_folder(spark, output_dir)
    if files.exists(spark, f"{data_dir}/genres.csv"):
        tracks = archive.read_csv_records(
            spark, f"{data_dir}/tracks.csv", archive.TRACK_FIELDS
        )
        genres = archive.read_csv_records(
            spark, f"{data_dir}/genres.csv", archive.GENRE_FIELDS
        )
    else:
        tracks, genres = (
            read_table(spark, data_dir, spec) for spec in (TRACK_CSV, GENRE_CSV)
        )

    records = materialize(archive.import_tracks(tracks, genres))
    accepted = records.filter("status = 'ok'").select(*archive.CATALOG_COLUMNS)
    rejected = records.filter("status != 'ok'").select(
        "record_id", "status", "csv_text"
    )
    run_concurrently(
        spark,
        lambda: publish(accepted, folder, "catalog", ["track_id"]),
        lambda: publish(rejected, folder, "rejected_records"),
    )
    return records.drop("csv_text")


def validate_service_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the service tables with defaults applied and return one row per rule violation.

    Fails before writing anything on a missing column, a null required value or a duplicate key.
    Writes all three tables in full, and copies their invalid rows to ``quarantine``.
    """
    folder = resolve_output_folder(spark, output_dir)
    users, tracks, history = (
        read_table(spark, data_dir, spec) for spec in SERVICE_TABLES
    )
    checks = [
        (users, APP_USERS, {}),
        (tracks, TRACKS, {}),
        (history, LISTENING_HISTORY, {"user_id": users, "track_id": tracks}),
    ]
    run_concurrently(
        spark, *[partial(require_integrity, df, spec) for df, spec, _ in checks]
    )

    def load_table(df, spec, references) -> DataFrame:
        violations = materialize(find_rule_violations(df, spec, references))
        publish(df.fillna(spec.defaults), folder, spec.name)
        publish(
            get_invalid_rows(df, spec, violations), folder, f"quarantine/{spec.name}"
        )
        return violations.select(lit(spec.name).alias("table_name"), "row_id", "rule")

    return union_by_name(
        run_concurrently(spark, *[partial(load_table, *check) for check in checks])
    )


def unify_stores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load both stores into a common schema and return all plays with user and catalog details.

    Writes ``common_users``, ``common_catalog`` and ``common_plays``.
    """
    folder = resolve_output_folder(spark, output_dir)
    service = UnifiedStore.of_service(
        *(read_items(spark, data_dir, spec) for spec in SERVICE_TABLES)
    )
    trainer = UnifiedStore.of_trainer(
        *(read_items(spark, data_dir, spec) for spec in TRAINER_TABLES)
    )
    tables = vars(service.union(trainer))
    write_tasks = [
        partial(publish, df, folder, f"common_{name}") for name, df in tables.items()
    ]
    return UnifiedStore(*run_concurrently(spark, *write_tasks)).detailed_plays()


def parse_request_bodies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw JSON requests, apply defaults and report the reason for each rejection.

    Writes valid requests to ``recommend_requests`` for serving and the rest to ``rejected_bodies``.
    """
    folder = resolve_output_folder(spark, output_dir)
    parsed = parse_bodies(read_table(spark, data_dir, REQUEST_BODIES))
    is_ok = col("status") == "ok"
    parsed = materialize(parsed.withColumn("body", when(~is_ok, col("body"))))
    requests = parsed.withColumnsRenamed(
        {"body_id": "request_id", "received_at": "requested_at"}
    )
    accepted = requests.filter(is_ok).select(*RECOMMEND_REQUESTS.columns)
    rejected = parsed.filter(~is_ok).select(*REQUEST_BODIES.columns, "status")
    run_concurrently(
        spark,
        lambda: publish(accepted, folder, RECOMMEND_REQUESTS.name),
        lambda: publish(rejected, folder, "rejected_bodies"),
    )
    return parsed.drop("received_at", "body")
