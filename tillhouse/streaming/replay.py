"""Helpers for backfilling streaming jobs by replaying stored feeds."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.streaming import StreamingQuery

from tillhouse.session import shuffle_partitions
from tillhouse.sources.files import list_names, rename
from tillhouse.sources.scratch import scratch_path
from tillhouse.streaming.runtime import read_inbox, streaming_session


def stateful_session(spark: SparkSession) -> SparkSession:
    """Create a session for a stateful streaming job.

    State partitions are capped at the cluster's core count because each one writes files in every batch and
    adaptive query execution cannot coalesce them.
    """
    return streaming_session(
        spark, min(spark.sparkContext.defaultParallelism, shuffle_partitions(spark))
    )


def replay_by_day(
    spark: SparkSession,
    feeds: Sequence[DataFrame],
    days: Sequence[date],
    start_job: Callable[..., StreamingQuery],
) -> None:
    """Replay one full day at a time, in order. The job receives one stream per feed and runs once per day."""
    feed_inboxes = [(df, scratch_path(spark, "inbox")) for df in feeds]
    # If there are no days, run once on empty input so the job still creates its table.
    for day in days or [None]:
        for df, inbox in feed_inboxes:
            df.where(col("feed_date") == day).write.parquet(inbox, mode="append")
        start_job(
            *[read_inbox(spark, inbox, df.schema) for df, inbox in feed_inboxes]
        ).awaitTermination()


def replay_unordered(
    spark: SparkSession,
    df: DataFrame,
    num_batches: int,
    start_job: Callable[..., StreamingQuery],
) -> None:
    """Replay each row once, in arbitrary order, across ``num_batches`` batches. The job must accept a ``trigger``."""
    staging_dir = scratch_path(spark, "outbox")
    inbox = scratch_path(spark, "inbox")
    df.withColumn("batch", monotonically_increasing_id() % num_batches).write.parquet(
        staging_dir, partitionBy="batch"
    )
    batch_dirs = list_names(spark, staging_dir)
    if batch_dirs:
        rename(spark, f"{staging_dir}/{batch_dirs.pop()}", inbox)
    else:
        df.write.parquet(inbox)
    query = start_job(
        read_inbox(spark, inbox, df.schema), trigger={"processingTime": "0 seconds"}
    )
    try:
        query.processAllAvailable()
        for batch_dir in batch_dirs:
            rename(spark, f"{staging_dir}/{batch_dir}", f"{inbox}/{batch_dir}")
            # Wait twice: the first call may return based on a file listing that started before the rename.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
