"""Read and write tables by name in a warehouse folder."""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from tillhouse.session import enable_skew_splitting
from tillhouse.sources.committed import UNPARTITIONED, CommittedTable, Partitioning
from tillhouse.sources.files import exists, list_names, resolve_hadoop_path, rename
from tillhouse.sources.scratch import scratch_path

log = logging.getLogger(__name__)

_TABLE_NAME = re.compile(r"(?![._])[\w%.~-]+", re.ASCII)


class Warehouse(Mapping[str, DataFrame]):
    """Stores full-refresh tables as plain Parquet folders and incremental tables as committed tables.

    Without a ``path``, the warehouse starts empty and is deleted when the application exits.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = enable_skew_splitting(spark)
        self.path = (
            scratch_path(spark, "warehouse")
            if path is None
            else resolve_hadoop_path(spark, path)[1].toString()
        )
        self._schemas: dict[str, StructType] = {}

    def path_of(self, name: str) -> str:
        return f"{self.path}/{_validate_table_name(name)}"

    def state_path(self, name: str) -> str:
        """Return the path for internal job state that persists across runs. It is excluded from table listings."""
        return f"{self.path}/_state/{_validate_table_name(name)}"

    def replace(
        self, name: str, rows: DataFrame, partition: tuple[str, str] | None = None
    ) -> int:
        """Overwrite a table, or one ``partition`` (column, value), and return the number of rows written.

        Rows are written to a standby folder, which is swapped with the active one once the write completes.
        A failed write leaves the table unchanged. After a successful write, ``_previous`` holds the prior version.
        """
        subpath = _validate_table_name(name) + (
            "/" + "=".join(map(_validate_table_name, partition)) if partition else ""
        )
        active, standby, temp = (
            f"{self.path}/{folder}{subpath}"
            for folder in ("", "_previous/", "_transit/")
        )
        if exists(self.spark, temp):
            # Recover from an earlier job that was interrupted mid-swap.
            rename(self.spark, temp, standby if exists(self.spark, active) else active)
        observation = Observation()
        rows.observe(observation, count("*").alias("rows")).write.parquet(
            standby, mode="overwrite"
        )
        renames = (
            [(active, temp), (standby, active), (temp, standby)]
            if exists(self.spark, active)
            else [(standby, active)]
        )
        for source, target in renames:
            rename(self.spark, source, target)
        if not partition:
            self._schemas[name] = rows.schema
        row_count = observation.get["rows"]
        log.info("%s: %d rows written", subpath, row_count)
        return row_count

    def store(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table and read it back."""
        self.replace(name, rows)
        return self.read(name)

    def committed(
        self, name: str, partitioning: Partitioning = UNPARTITIONED
    ) -> CommittedTable:
        return CommittedTable(self.spark, self.path_of(name), partitioning)

    def state(
        self, name: str, partitioning: Partitioning = UNPARTITIONED
    ) -> CommittedTable:
        return CommittedTable(self.spark, self.state_path(name), partitioning)

    def read(
        self,
        name: str,
        columns: Sequence[str] | None = None,
        where: Column | str | None = None,
    ) -> DataFrame:
        """Read a plain Parquet or committed table, with column pruning and predicate pushdown."""
        if name not in self._schemas and (table := self.committed(name)).exists:
            df = table.read(where=where)
        else:
            df = self.spark.read.load(
                self.path_of(name), "parquet", self._schemas.get(name)
            )
            df = df if where is None else df.where(where)
        return df.select(*columns) if columns else df

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self:
            raise KeyError(f"{self.path} has no table {name}")
        return self.read(name)

    def __contains__(self, name: object) -> bool:
        return name in list_names(self.spark, self.path)

    def __iter__(self) -> Iterator[str]:
        return iter(list_names(self.spark, self.path))

    def __len__(self) -> int:
        return len(list_names(self.spark, self.path))


def publish_views(tables: Mapping[str, DataFrame]) -> None:
    """Register each table as a temporary view of the same name for use in ``spark.sql``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(f"`{name}`")


def _validate_table_name(name: str) -> str:
    if not _TABLE_NAME.fullmatch(name):
        raise ValueError(f"{name!r} cannot be the name of a table")
    return name
