"""Intermediate tables in the cluster's shared checkpoint folder.

A staged table truncates the plan's lineage and survives executor loss. All tables are written to
a new folder per application, which is deleted when the application exits.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillhouse.session import AGGREGATION_SETTINGS, default_settings
from tillhouse.sources.files import resolve_hadoop_path

_application_folders: dict[tuple[str, str], str] = {}
_staged_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique temporary path, accessible to all executors for the lifetime of the application."""
    shared_folder = _shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, shared_folder)
    if cache_key not in _application_folders:
        _application_folders[cache_key] = _create_scratch_folder(spark, shared_folder)
    return f"{_application_folders[cache_key]}/{label}-{uuid4().hex}"


def stage(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize ``rows`` to Parquet and read them back. This also gives Spark accurate size statistics."""
    path = scratch_path(rows.sparkSession, "stage")
    rows.write.partitionBy(*partition_by).parquet(path)
    staged_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _staged_paths[staged_df] = path
    return staged_df


def stage_aggregation(rows: DataFrame) -> DataFrame:
    """Stage a high-cardinality aggregation, using tasks small enough for their hash tables to fit in memory."""
    with default_settings(rows.sparkSession, AGGREGATION_SETTINGS):
        return stage(rows)


def release(*tables: DataFrame) -> None:
    """Delete tables returned by :func:`stage`, which must not be read afterwards. Other tables are ignored."""
    for table in tables:
        if path := _staged_paths.pop(table, None):
            file_system, folder = resolve_hadoop_path(table.sparkSession, path)
            file_system.delete(folder, True)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage ``rows`` and delete the files when the context exits, so that staged copies do not accumulate."""
    staged_df = stage(rows)
    try:
        yield staged_df
    finally:
        release(staged_df)


def stage_and_measure(rows: DataFrame, aggregate: Column) -> tuple[DataFrame, Any]:
    """Stage ``rows`` and evaluate one ``aggregate`` over them in the same pass."""
    observation = Observation()
    staged_df = stage(rows.observe(observation, aggregate.alias("value")))
    return staged_df, observation.get["value"]


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if folder := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return folder
    if sc.master == "local" or sc.master.startswith("local["):
        return tempfile.gettempdir()
    raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")


def _create_scratch_folder(spark: SparkSession, shared_folder: str) -> str:
    file_system, folder = resolve_hadoop_path(
        spark, f"{shared_folder}/tillhouse-{uuid4().hex}"
    )
    file_system.mkdirs(folder)
    file_system.deleteOnExit(folder)
    return folder.toString()
