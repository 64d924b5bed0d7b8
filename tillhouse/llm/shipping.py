"""Distribute the library to executors so Python workers can import it."""

from __future__ import annotations

import io
from pathlib import Path
from zipfile import ZipFile

from pyspark.sql import SparkSession

from tillhouse.sources.files import resolve_hadoop_path
from tillhouse.sources.scratch import scratch_path

_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Ship the package to executors once per application. Skipped if imported from a zip, which they already have."""
    package_dir = Path(__file__).parents[1]
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    file_system, path = resolve_hadoop_path(
        spark, f"{scratch_path(spark, package_dir.name)}.zip"
    )
    stream = file_system.create(path)
    try:
        stream.write(zip_buffer.getvalue())
    finally:
        stream.close()
    sc.addPyFile(path.toUri().toString())
    _shipped_app_ids.add(sc.applicationId)
