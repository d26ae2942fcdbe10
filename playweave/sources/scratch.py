"""Intermediate tables written to shared storage so that they survive executor loss."""

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from playweave.sources.files import ManagedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scratch_scope: ContextVar[ExitStack | None] = ContextVar("scratch_owner", default=None)
_active_writes: Counter[SparkSession] = Counter()
_active_writes_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, which also holds Spark's checkpoints.

    The path comes from the session configuration. It may be unset only in local mode, where a
    temporary folder is used instead.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="playweave-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new output path under the shared folder."""
    return output_dir.rstrip("/") if output_dir else _new_scratch_path(spark, "output")


class ScratchTable:
    """A DataFrame materialized as Parquet in a new folder and read back as ``rows``.

    This truncates lineage like a checkpoint. Unlike a checkpoint, it supports column pruning and
    has accurate size statistics for planning downstream joins. The table exists until it is
    dropped, until the enclosing :func:`scratch_scope` exits, or otherwise until the application
    ends. Its upstream shuffle files are removed from the executors as soon as it is written.
    """

    def __init__(self, rows: DataFrame):
        spark = rows.sparkSession
        self.path = _new_scratch_path(spark, "scratch")
        self._folder = ManagedFolder(spark, self.path)
        owner = _scratch_scope.get()
        if owner is None:
            self._folder.remove_at_exit()
        else:
            owner.callback(self.drop)
        with _shuffle_cleanup(spark):
            rows.write.mode("append").parquet(self.path)
        self.rows = spark.read.schema(rows.schema).parquet(self.path)

    def drop(self) -> None:
        self._folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, to avoid expensive recomputation."""
    return ScratchTable(rows).rows


@contextmanager
def kept_until(owner: ExitStack) -> Iterator[None]:
    """Keep the scratch tables created inside the block until ``owner`` is closed."""
    token = _scratch_scope.set(owner)
    try:
        yield
    finally:
        _scratch_scope.reset(token)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Drop the block's scratch tables on exit, so they do not accumulate in long-running jobs."""
    with ExitStack() as owner, kept_until(owner):
        yield


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query, unless the session configures it explicitly.

    Otherwise the files remain until the JVM garbage-collects the plan, and accumulate in loops.
    """
    with _active_writes_lock:
        owns_conf = (
            spark in _active_writes
            or spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None
        )
        if owns_conf:
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
            _active_writes[spark] += 1
    try:
        yield
    finally:
        if owns_conf:
            with _active_writes_lock:
                _active_writes[spark] -= 1
                if not _active_writes[spark]:
                    del _active_writes[spark]
                    spark.conf.unset(SHUFFLE_CLEANUP_SETTING)


def _new_scratch_path(spark: SparkSession, purpose: str) -> str:
    return f"{get_shared_folder(spark)}/playweave-{purpose}/{uuid.uuid4().hex}"
