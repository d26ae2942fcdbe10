"""Run streaming queries that write each micro-batch to tables exactly once across restarts."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from playweave.sources.scratch import ScratchTable, scratch_scope

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
CHANGELOG_SETTING = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)


def run_stream(
    stream: DataFrame,
    checkpoint: str,
    batch_handler: Callable[[DataFrame, str], None],
    poll_seconds: int | None,
    summarize: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Call ``batch_handler`` with each micro-batch's new or updated rows and a commit label.

    Spark replays an incomplete batch with the same rows and label, and table writes are idempotent
    per label. Each batch is materialized first, so the handler can read it repeatedly and benefits
    from adaptive query execution. Empty batches after the first, such as those that only advance a
    watermark, are skipped. If ``summarize`` is given, only its output for each batch is
    materialized and passed to the handler.
    """
    spark = stream.sparkSession

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch = summarize(batch) if summarize else batch
        with scratch_scope():
            staged_df = spark.read.schema(batch.schema).parquet(
                ScratchTable(batch).path
            )
            if batch_id == 0 or not staged_df.isEmpty():
                batch_handler(staged_df, f"batch-{batch_id}")

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    if poll_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{poll_seconds} seconds")
    with _use_disk_state_store(spark):
        query = writer.start(checkpointLocation=checkpoint)
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _use_disk_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily default to the off-heap RocksDB state store, keeping any explicit settings."""
    defaults = {STATE_STORE_SETTING: ROCKSDB_STATE_STORE, CHANGELOG_SETTING: "true"}
    missing_conf = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in missing_conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing_conf:
            spark.conf.unset(key)
