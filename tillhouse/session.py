"""Spark session setup, job configuration, and concurrent submission of independent actions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Without this, Spark skips skew join optimization whenever the next aggregation reuses the join's partitioning.
SKEW_SETTINGS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A refresh compiles several hundred classes, which are reused for the next feed date.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# For jobs that write many large tables sequentially.
BULK_SETTINGS = {
    # Otherwise each step's shuffle files stay on disk until the driver runs garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Snappy cannot compress hex digests, and only Parquet v2 delta-encodes ids.
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.writer.version": "v2",
}

# For high-cardinality aggregations with nearly as many groups as rows. Spark sizes tasks by compressed bytes,
# but a row of ids takes about 15 times as much space in a hash table.
AGGREGATION_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
    # Limit Arrow batches by row count only. With any lower byte limit, Spark measures the batch after every row.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1),
}

CONCURRENT_ACTIONS = 8

_setting_ref_counts: dict[tuple[SparkSession, str], int] = {}
_setting_ref_counts_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return enable_skew_splitting(builder.getOrCreate())


def enable_skew_splitting(spark: SparkSession) -> SparkSession:
    """Force AQE skew join optimization, unless the session already configures it explicitly."""
    for key, value in SKEW_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply defaults for unset config keys, and unset each key when the last context using it exits."""
    with _setting_ref_counts_lock:
        keys = [
            key
            for key in settings
            if (spark, key) in _setting_ref_counts or spark.conf.get(key, None) is None
        ]
        for key in keys:
            spark.conf.set(key, settings[key])
            _setting_ref_counts[spark, key] = (
                _setting_ref_counts.get((spark, key), 0) + 1
            )
    try:
        yield
    finally:
        with _setting_ref_counts_lock:
            for key in keys:
                _setting_ref_counts[spark, key] -= 1
                if not _setting_ref_counts[spark, key]:
                    del _setting_ref_counts[spark, key]
                    spark.conf.unset(key)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to each item in a thread pool, so that independent Spark jobs share the cluster."""
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
