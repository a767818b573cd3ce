"""Exactly-once micro-batch writes and helpers for running streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ticketlens.runtime import force_evaluation, default_settings, is_local
from ticketlens.sources.datasets import Dataset

# State grows with every distinct key, so store it on disk in RocksDB rather than on the heap.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def write_batches_idempotently(
    stream: DataFrame, target: Dataset, write: Callable[[DataFrame, str], object]
) -> DataStreamWriter:
    """Call ``write(batch, tag)`` for each micro-batch not yet committed to ``target``.

    Spark can replay the last batch after a restart. ``write`` must therefore end by committing to
    ``target`` with the tag, which is used to detect replays.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        tag = f"{query_id}-batch{batch_id}"
        if target.commits.has(tag):
            # A replayed batch must still run, or the state store would fall behind the offsets.
            force_evaluation(batch)
        else:
            write(batch, tag)

    target.create_if_missing()
    return stream.writeStream.outputMode("update").foreachBatch(process_batch)


def start(
    spark: SparkSession, writer: DataStreamWriter, checkpoint_dir: str
) -> StreamingQuery:
    """Start a streaming query, or resume it from its checkpoint.

    The first start fixes the number of state partitions at ``spark.sql.shuffle.partitions``, so
    size it for future growth. If it is unset, a local session uses one partition per core.
    """
    settings = dict(_STATE_STORE_CONFIG)
    if is_local(spark):
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with default_settings(spark, settings):
        return writer.option("checkpointLocation", checkpoint_dir).start()


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, checkpoint_dir: str
) -> None:
    """Process everything that arrived since the last run, then stop."""
    start(spark, writer.trigger(availableNow=True), checkpoint_dir).awaitTermination()
