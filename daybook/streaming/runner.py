"""Helpers for running streaming queries that write to an upsert table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook import session
from daybook.sinks.upsert import UpsertTable

# State is unbounded without a watermark, so keep it on disk in RocksDB instead of on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def run_stream_to_table(
    table: UpsertTable,
    stream_df: DataFrame,
    process_batch: Callable[[str, DataFrame], None],
    interval: str | None = None,
) -> DataFrame:
    """Call ``process_batch(batch_name, batch_df)`` per micro-batch, then return the table's rows.

    The checkpoint is stored in the table directory, so both are retained, moved and dropped
    together. On restart, Spark replays the unfinished batch under the same name, and the table
    skips it if it was already committed.

    Args:
        interval: the trigger interval, such as ``"5 minutes"``. If set, runs until interrupted.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_name = f"micro-batch {batch_id}"
        if table.has_batch(batch_name):
            # Stateful operators commit their state only when their output is fully consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            process_batch(batch_name, batch_df)

    with session.defaults(stream_df.sparkSession, STATE_SETTINGS):
        query = (
            stream_df.writeStream.outputMode("update")
            .option("checkpointLocation", table.checkpoint_location)
            .foreachBatch(on_batch)
            .trigger(**trigger)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return table.read()


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas an aggregation
    combines them map-side. In a stream, the current timestamp is fixed per micro-batch and
    checkpointed, so a row is new if and only if it has been seen with a single timestamp.
    """
    return (
        stream_df.withColumn("batch_time", F.current_timestamp())
        .groupBy(*stream_df.columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )
