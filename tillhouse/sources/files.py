"""Helpers for small metadata files, such as commit records and run logs, on any file system Spark can write to."""

from __future__ import annotations

import json
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop file system and the fully qualified Hadoop path for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or folder, failing if the destination already exists."""
    file_system, target = resolve_hadoop_path(spark, new_path)
    file_system.mkdirs(target.getParent())
    if file_system.exists(target) or not file_system.rename(
        resolve_hadoop_path(spark, path)[1], target
    ):
        raise OSError(f"could not move {path} to {new_path}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or an empty list if it does not exist."""
    file_system, path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    names = (status.getPath().getName() for status in file_system.listStatus(path))
    return sorted(name for name in names if not name.startswith((".", "_")))


class Journal:
    """An append-only log of sequentially numbered JSON files. The folder is listed once, when the log is opened.

    Records are written atomically and are immutable.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        stems = (name.removesuffix(".json") for name in list_names(spark, folder))
        self._numbers = [int(stem) for stem in stems if stem.isdigit()]

    def last(self) -> dict | None:
        return self._read(self._numbers[-1]) if self._numbers else None

    def records(self) -> list[dict]:
        return [self._read(sequence_number) for sequence_number in self._numbers]

    def require_current(self) -> None:
        """Raise if another writer has appended a record since the journal was opened."""
        if exists(self.spark, self._path(self._next_number)):
            raise FileExistsError(
                f"another job has written to {self.folder} in the meantime"
            )

    def append(self, record: dict) -> None:
        self.require_current()
        file_system, temp_path = resolve_hadoop_path(
            self.spark, f"{self.folder}/.{uuid4().hex}"
        )
        stream = file_system.create(temp_path)
        try:
            stream.write(json.dumps(record).encode() + b"\n")
        finally:
            stream.close()
        if not file_system.rename(
            temp_path, resolve_hadoop_path(self.spark, self._path(self._next_number))[1]
        ):
            raise OSError(f"could not append to {self.folder}")
        self._numbers.append(self._next_number)

    @property
    def _next_number(self) -> int:
        return self._numbers[-1] + 1 if self._numbers else 1

    def _path(self, sequence_number: int) -> str:
        return f"{self.folder}/{sequence_number:010d}.json"

    def _read(self, sequence_number: int) -> dict:
        file_system, path = resolve_hadoop_path(self.spark, self._path(sequence_number))
        stream = file_system.open(path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()
