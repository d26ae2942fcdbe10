"""Spark session setup, tuning thresholds, and helpers for running independent jobs concurrently."""

from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import dataclass
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
MAX_CONCURRENT_JOBS = 4


@dataclass(frozen=True)
class Threshold:
    """A configurable size at which an operator switches strategy.

    Thresholds affect performance, not which rows are read.
    """

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


BROADCAST_ITEMS = Threshold("spark.playweave.search.broadcastItems", 100_000)
BROADCAST_BYTES = Threshold("spark.playweave.search.broadcastBytes", 128 * 2**20)
QUERIES_PER_TASK = Threshold("spark.playweave.search.queriesPerTask", 10_000)
ROWS_PER_KEY = Threshold("spark.playweave.join.rowsPerKey", 1_000_000)
PARTNERS_PER_TASK = Threshold("spark.playweave.als.partnersPerTask", 250_000)
BAND_BYTES = Threshold("spark.playweave.als.bandBytes", 256 * 2**20)
CONCURRENT_FIT_BYTES = Threshold("spark.playweave.als.sideBySideBytes", 4 * 2**30)
SIMILARITY_PARTITIONING_BYTES = Threshold(
    "spark.playweave.als.seatingBytes", 16 * 2**30
)
BITMAP_BYTES = Threshold("spark.playweave.explain.bitmapBytes", 64 * 2**20)
HORIZON_SECONDS = Threshold("spark.playweave.stream.horizonSeconds", 3600)
ROWS_PER_CELL = Threshold("spark.playweave.table.rowsPerCell", 4_000_000)
TABLE_BUCKETS = Threshold("spark.playweave.table.buckets", 16)


def session_builder(name: str = "playweave") -> SparkSession.Builder:
    """Return a session builder with the recommended settings. None is required for correctness."""
    return SparkSession.builder.appName(name).config(map=SESSION_SETTINGS)


def compute_partitions(spark: SparkSession) -> int:
    """Return the partition count for CPU-bound stages, which Spark otherwise sizes by bytes."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to make use of otherwise idle cores."""
    return run_pipelined(spark, jobs)


def run_pipelined(spark: SparkSession, jobs: Iterable[Callable[[], Any]]) -> list[Any]:
    """Like :func:`run_concurrently`, but submit each job as soon as the iterable yields it."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        targets = (inheritable_thread_target(spark)(job) for job in jobs)
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]


def prefetch(
    spark: SparkSession, jobs: Iterable[Callable[[], Any]], lookahead: int
) -> Iterator[Any]:
    """Yield job results in order while the next ``lookahead`` jobs run in the background."""
    with ThreadPoolExecutor(lookahead) as pool:
        futures = deque()
        for job in jobs:
            futures.append(
                pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            )
            if len(futures) > lookahead:
                yield futures.popleft().result()
        while futures:
            yield futures.popleft().result()
