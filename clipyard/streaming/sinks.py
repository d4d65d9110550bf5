"""Exactly-once sinks for the streaming jobs."""

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clipyard.session import get_fixed_partition_count, temporary_settings
from clipyard.sources.store import Step, TableStore

# Query defaults, which the session config can override. RocksDB lets state grow beyond memory.
# Row count tracking is disabled because it would cost a read for every write.
_STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A query copies the session config at startup, so two queries must not modify it concurrently.
_START_LOCK = threading.Lock()


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, out_dir: str, every: str | None
) -> StreamingQuery:
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _START_LOCK:
        settings = {
            key: spark.conf.get(key, value) for key, value in _STREAM_SETTINGS.items()
        }
        settings["spark.sql.shuffle.partitions"] = str(get_fixed_partition_count(spark))
        with temporary_settings(spark, settings):
            return writer.option("checkpointLocation", f"{out_dir}/_checkpoint").start()


def append_to_files(
    df: DataFrame,
    out_dir: str,
    table: str,
    every: str | None,
    partition_by: str | None = None,
) -> StreamingQuery:
    """Append a stream to the compressed Parquet table ``<out_dir>/<table>``."""
    path = f"{out_dir}/{table}"
    writer = df.writeStream.format("parquet").options(path=path, compression="zstd")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    return _start_query(df.sparkSession, writer, out_dir, every)


def apply_to_store(
    df: DataFrame,
    out_dir: str,
    process_batch: Callable[[Step, DataFrame], None],
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Apply each micro-batch to the ``TableStore`` at ``out_dir`` as one atomic step."""
    store = TableStore(df.sparkSession, out_dir)

    def process_batch_once(batch: DataFrame, batch_id: int) -> None:
        step_name = f"micro-batch-{batch_id}"
        if store.has_run(step_name):
            # The query stopped after the step committed but before Spark committed the batch. It
            # must still be evaluated, or its state updates would be missing from the checkpoint.
            batch.write.format("noop").mode("append").save()
            return
        with store.step(step_name) as step:
            process_batch(step, batch)

    writer = df.writeStream.outputMode(output_mode).foreachBatch(process_batch_once)
    return _start_query(df.sparkSession, writer, out_dir, every)
