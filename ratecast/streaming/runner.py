"""Runner for checkpointed streaming queries that write to stored tables and can be restarted at any point."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ratecast.session import get_parallelism
from ratecast.sources.files import StoragePath
from ratecast.sources.store import StoredTable

# Late rows are never dropped, so state is never evicted. RocksDB lets it grow beyond the heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def run_streaming_updates(
    table: StoredTable,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None,
    output_mode: str = "append",
) -> DataFrame:
    """Run ``process_batch`` on each micro-batch, then return the contents of the target table.

    Without an ``interval`` the query stops after processing all available data; with one, such as
    "5 minutes", it keeps polling for new files. The checkpoint is stored with the table. On restart Spark
    replays the unfinished batch with the same ID, so ``process_batch`` must pass that ID to its writes.
    """
    spark = stream_df.sparkSession
    checkpoint_dir = f"{table.versions.path}/progress"
    if table.exists() and not StoragePath(spark, checkpoint_dir).exists():
        raise FileNotFoundError(
            f"{checkpoint_dir} is gone, so batches would be numbered anew; use a new output folder"
        )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with _temporary_conf_defaults(
        spark,
        {
            **_ROCKSDB_STATE_CONF,
            "spark.sql.shuffle.partitions": str(get_parallelism(spark)),
        },
    ):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return table.read()


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, so that a query can copy them when it starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
