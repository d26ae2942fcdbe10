"""Helpers shared by the batch jobs."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from playweave.operators.content import ContentModel
from playweave.operators.factors import FactorModel
from playweave.operators.hybrid import HybridModel
from playweave.operators.metrics import Truth
from playweave.operators.plays import USER_ITEM_KEYS, build_listening_cells
from playweave.operators.splits import split_by_time, train_and_test
from playweave.session import run_concurrently
from playweave.sources import files
from playweave.sources.inputs import read_items
from playweave.sources.schemas import LISTENING_HISTORY, TRACKS
from playweave.sources.scratch import materialize, resolve_output_folder
from playweave.sources.tables import Table, VersionedFolder


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_items(spark, data_dir, LISTENING_HISTORY)


def load_or_fit_content_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> ContentModel:
    """Load the content model (standalone or bundled) from ``model_dir`` if given, else fit one."""
    if model_dir is None:
        return ContentModel.standardized(read_items(spark, data_dir, TRACKS))
    version_dir = VersionedFolder(spark, model_dir).current()
    content_dir = f"{version_dir}/content"
    return ContentModel.read(
        spark, content_dir if files.exists(spark, content_dir) else version_dir
    )


def build_content_cells(history_df: DataFrame) -> DataFrame:
    """Materialize the user-item cells with only the columns content-based recommendation needs."""
    return materialize(
        build_listening_cells(history_df).select(*USER_ITEM_KEYS, "total_plays")
    )


def load_content_and_cells(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> tuple[ContentModel, DataFrame]:
    """Return the content model and the user-item cells, computed concurrently."""
    content_model, cells_df = run_concurrently(
        spark,
        lambda: load_or_fit_content_model(spark, data_dir, model_dir),
        lambda: build_content_cells(read_history(spark, data_dir)),
    )
    return content_model, cells_df


def build_training_cells(history_df: DataFrame) -> DataFrame:
    """Materialize the user-item cells with the columns needed for training and blending."""
    return materialize(build_listening_cells(history_df).drop("last_played"))


def split_train_and_truth(history_df: DataFrame) -> tuple[DataFrame, Truth]:
    """Split the history by time into earlier training cells and later ground truth."""
    train_df, test_df = train_and_test(split_by_time(history_df))
    steps = (lambda: build_training_cells(train_df), lambda: Truth.of(test_df))
    return tuple(run_concurrently(history_df.sparkSession, *steps))


def factor_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    model_dir: str | None,
    recall: float | None = None,
) -> FactorModel:
    """Load the factor model from ``model_dir`` if given, else fit and save it as ``factor_model``.

    With ``recall``, the model uses approximate search, and a new one is saved with search indexes.
    """
    if model_dir is not None:
        return replace(FactorModel.load(spark, model_dir), recall=recall)
    model = replace(
        FactorModel.fit(build_training_cells(read_history(spark, data_dir))),
        recall=recall,
    )
    saved_model = model.save(
        spark, f"{resolve_output_folder(spark, output_dir)}/factor_model"
    )
    return replace(saved_model, recall=recall)


def service_model(
    spark: SparkSession,
    data_dir: str,
    cells_df: DataFrame | None,
    output_dir: str,
    model_dir: str | None,
    recall: float | None = None,
) -> HybridModel:
    """Load the hybrid model from ``model_dir`` if given, else fit and save it as ``service_model``.

    ``recall`` has the same effect as in :func:`factor_model`.
    """
    if model_dir is not None:
        return HybridModel.load(spark, model_dir).with_recall(recall)
    model = HybridModel.fit(cells_df, read_items(spark, data_dir, TRACKS)).with_recall(
        recall
    )
    return model.save(spark, f"{output_dir}/service_model").with_recall(recall)


def publish(
    rows: DataFrame, output_dir: str | None, name: str, order_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the output table ``name`` and return the stored rows."""
    spark = rows.sparkSession
    return Table(
        spark, f"{resolve_output_folder(spark, output_dir)}/{name}", order_by
    ).replace(rows)


def to_track_columns(rows: DataFrame) -> DataFrame:
    """Rename the generic item columns to match the service's track schema."""
    return rows.withColumnsRenamed(
        {
            "item_id": "track_id",
            "similar_id": "similar_track_id",
            "item_count": "track_count",
            "item_value": "track_value",
            "trained_items": "trained_tracks",
            "known_items": "known_tracks",
        }
    )


def to_song_columns(rows: DataFrame) -> DataFrame:
    """Rename the generic item columns to match the trainer's song schema."""
    return rows.withColumnsRenamed(
        {"item_id": "song_id", "similar_id": "similar_song_id"}
    )
