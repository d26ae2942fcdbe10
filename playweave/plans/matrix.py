"""Jobs that build, summarize and split the user-track matrix."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from playweave.operators.factors import TRACK_SETTINGS
from playweave.operators.joins import union_by_name
from playweave.operators.plays import (
    USER_ITEM_KEYS,
    build_listening_cells,
    summarize_matrix,
    index_by_first_appearance,
    of_users,
    build_song_cells,
)
from playweave.operators.serving import requesting_users
from playweave.operators.sketches import estimate_matrix_sizes
from playweave.operators.splits import (
    SEED,
    TEST_PERCENT,
    split_at_random,
    split_by_time,
    split_newest_per_user,
)
from playweave.plans.common import (
    to_song_columns,
    to_track_columns,
    publish,
    read_history,
)
from playweave.session import run_concurrently
from playweave.sources.inputs import read_items, read_table
from playweave.sources.schemas import INTERACTIONS, RECOMMEND_REQUESTS
from playweave.sources.scratch import resolve_output_folder


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history rows of each distinct user who requested recommendations."""
    users = requesting_users(read_table(spark, data_dir, RECOMMEND_REQUESTS))
    history = read_history(spark, data_dir).select(
        "history_id", *USER_ITEM_KEYS, "play_count"
    )
    return to_track_columns(of_users(history, users).select(history.columns))


def interaction_matrix(
    spark: SparkSession, data_dir: str, alpha: float = TRACK_SETTINGS.alpha
) -> DataFrame:
    """Return one row per user-track pair, with its confidence and training weight."""
    training_weight = (1 + alpha * col("confidence")).alias("training_weight")
    cells = build_listening_cells(read_history(spark, data_dir))
    return to_track_columns(
        cells.select(*cells.columns[:-1], training_weight, "last_played")
    )


def index_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map user and track ids to zero-based matrix indices, in order of first appearance.

    Writes ``index_by_id`` and ``index_by_position`` to support lookups in both directions.
    """
    folder = resolve_output_folder(spark, output_dir)
    history = read_history(spark, data_dir)

    def build_index(entity_type: str, id_col: str) -> DataFrame:
        return index_by_first_appearance(history, id_col).select(
            lit(entity_type).alias("side"),
            col(id_col).alias("entity_id"),
            col("idx").cast("int"),
        )

    index_tasks = partial(build_index, "user", "user_id"), partial(
        build_index, "track", "item_id"
    )
    mapping = union_by_name(run_concurrently(spark, *index_tasks))
    key_cols = ["side", "entity_id"]
    published, _ = run_concurrently(
        spark,
        lambda: publish(
            mapping.repartitionByRange(*key_cols), folder, "index_by_id", key_cols
        ),
        lambda: publish(mapping, folder, "index_by_position", ["side", "idx"]),
    )
    return published


def matrix_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size and sparsity of the user-track matrix."""
    return to_track_columns(
        summarize_matrix(build_listening_cells(read_history(spark, data_dir)))
    )


def approx_matrix_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users, tracks and pairs per month and overall, to size training cheaply."""
    return to_track_columns(estimate_matrix_sizes(read_history(spark, data_dir)))


def random_split(
    spark: SparkSession,
    data_dir: str,
    test_percent: int = TEST_PERCENT,
    seed: int = SEED,
) -> DataFrame:
    """Randomly split listener-song pairs into train and test sets, reproducibly for a seed."""
    cells = build_song_cells(read_items(spark, data_dir, INTERACTIONS)).select(
        *USER_ITEM_KEYS, "total_plays"
    )
    return to_song_columns(split_at_random(cells, test_percent, seed))


def temporal_split(
    spark: SparkSession, data_dir: str, test_percent: int = TEST_PERCENT
) -> DataFrame:
    """Split the history at a global cutoff time, so training data precedes test data."""
    split_df = split_by_time(read_history(spark, data_dir), test_percent)
    return to_track_columns(
        split_df.select("history_id", *USER_ITEM_KEYS, "split", "cutoff")
    )


def leave_newest_out_split(
    spark: SparkSession, data_dir: str, test_percent: int = TEST_PERCENT
) -> DataFrame:
    """Hold out each listener's most recent songs, so every test listener also has training data."""
    cells = build_song_cells(read_items(spark, data_dir, INTERACTIONS))
    cells = cells.select(*USER_ITEM_KEYS, "total_plays", "last_played")
    return to_song_columns(split_newest_per_user(cells, test_percent))
