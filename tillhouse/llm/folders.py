"""Direct binary file I/O from Python workers, on any file system that Arrow supports."""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from tillhouse.sources.files import resolve_hadoop_path


@dataclass(frozen=True)
class SharedFolder:
    """A folder accessible from every cluster node, identified by a local path or a URI."""

    uri: str

    @classmethod
    def qualified(cls, spark: SparkSession, path: str) -> SharedFolder:
        """Resolve ``path`` as Spark would, so a path without a scheme uses the cluster's default file system."""
        return cls(resolve_hadoop_path(spark, path)[1].toString())

    def create(self) -> None:
        self._file_system.create_dir(self._path())

    def has(self, name: str) -> bool:
        return (
            self._file_system.get_file_info(self._path(name)).type
            != fs.FileType.NotFound
        )

    def file_sizes(self) -> dict[str, int]:
        """List file sizes recursively, keyed by relative path. If the URI is a single file, its key is ``""``."""
        root = self._file_system.get_file_info(self._path())
        selector = fs.FileSelector(root.path, recursive=True)
        entries = [root] if root.is_file else self._file_system.get_file_info(selector)
        return {
            entry.path[len(root.path) :].lstrip("/"): entry.size
            for entry in entries
            if entry.is_file
        }

    def open_input(self, name: str) -> pa.NativeFile:
        return self._file_system.open_input_file(self._path(name))

    def open_output(self, name: str) -> pa.NativeFile:
        return self._file_system.open_output_stream(
            self._path(name), compression=None, buffer_size=1 << 20
        )

    def rename(self, name: str, new_name: str) -> None:
        self._file_system.move(self._path(name), self._path(new_name))

    def read(self, name: str) -> bytes:
        with self.open_input(name) as stream:
            return stream.read()

    def read_array(self, name: str, dtype: str, start: int, count: int) -> np.ndarray:
        """Read a slice of a flat array. On a local file system, the result is a view of the memory-mapped file."""
        is_local = isinstance(self._file_system, fs.LocalFileSystem)
        item_size = np.dtype(dtype).itemsize
        with (
            pa.memory_map(self._path(name)) if is_local else self.open_input(name)
        ) as stream:
            stream.seek(int(start) * item_size)
            return np.frombuffer(
                stream.read_buffer(int(count) * item_size), dtype, int(count)
            )

    def __reduce__(self) -> tuple:
        return SharedFolder, (self.uri,)

    @cached_property
    def _location(self) -> tuple[fs.FileSystem, str]:
        if self.uri.startswith("file:") or "://" not in self.uri:
            return fs.LocalFileSystem(), os.path.abspath(
                self.uri.removeprefix("file://").removeprefix("file:")
            )
        return fs.FileSystem.from_uri(self.uri.replace("s3a://", "s3://", 1))

    @property
    def _file_system(self) -> fs.FileSystem:
        return self._location[0]

    def _path(self, name: str = "") -> str:
        return f"{self._location[1]}/{name}".rstrip("/")
