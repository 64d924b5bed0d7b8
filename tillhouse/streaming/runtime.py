"""Helpers for reading inbox folders as streams and starting the queries that consume them."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.sources.committed import CommittedTable
from tillhouse.sources.warehouse import Warehouse

Trigger = Mapping[str, object]

AVAILABLE_NOW: Trigger = {"availableNow": True}
MERGE_AFTER_BATCHES = 16

STREAM_SETTINGS = {
    # State grows with the number of emails or orders, so store it on disk rather than on the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Use one state store per join partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
    # No job emits rows when only the watermark advances, so state eviction can wait for the next batch with data.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    # Let joins use the sort order of bucketed lookups instead of re-sorting them in every batch.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
}


def streaming_session(
    spark: SparkSession, state_partitions: int | None = None
) -> SparkSession:
    """Create a separate streaming session with ``STREAM_SETTINGS``, overridden by any config set on ``spark``.

    The number of ``state_partitions`` is fixed when a checkpoint is first created.
    """
    session = spark.newSession()
    for key, value in (STREAM_SETTINGS | spark.conf.getAll).items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    if state_partitions:
        session.conf.set("spark.sql.shuffle.partitions", state_partitions)
    return session


def read_inbox(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files arriving in ``folder`` as a stream."""
    rate_limit_options = (
        {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    )
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup=True, **rate_limit_options)
        .parquet(folder)
    )


def upsert_into(
    table: CommittedTable, key: str, version: str
) -> Callable[[DataFrame, int], None]:
    """Return an idempotent ``foreachBatch`` function that upserts rows, keeping the highest ``version`` per key."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            # Spark only commits state for a batch that is consumed, so write it to the noop sink.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(
                batch_df,
                [key],
                version,
                batch=batch_id,
                merge_after=MERGE_AFTER_BATCHES,
            )

    return upsert_batch


def checkpoint_path(warehouse: Warehouse, table_name: str) -> str:
    return f"{warehouse.path}/_checkpoints/{table_name}"


def start(
    writer: DataStreamWriter, warehouse: Warehouse, table_name: str, trigger: Trigger
) -> StreamingQuery:
    """Start the query that maintains a table, with its checkpoint in the same warehouse."""
    return writer.trigger(**trigger).start(
        checkpointLocation=checkpoint_path(warehouse, table_name)
    )
