"""Partitioned Parquet tables with atomic in-place updates.

Plain Parquet has no MERGE, and overwriting active partitions loses rows if the job fails mid-write. So each
partition has two folders, ``slot=0`` and ``slot=1``. An update writes the changed partitions to their
inactive slots, then appends a small commit record with the active slots and the load's high-water mark.
A job that fails before committing leaves the table unchanged. Upserted rows are staged in ``pending=<n>``
folders, which are committed the same way, until they are compacted into the partitions.

Each table supports one writer at a time. A reader's snapshot is valid until the second subsequent update begins.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, lit
from pyspark.sql.types import StringType, StructType

from tillhouse.functions.dates import year_month
from tillhouse.operators.incremental import keep_latest_version, upsert, upsert_newer
from tillhouse.operators.joins import prefiltered_semi_join, split_by_possible_match
from tillhouse.operators.schemas import enforce_schema
from tillhouse.sources.files import Journal

NULL_PARTITION = "none"

_PENDING = "pending"
_ONLY_PARTITION = "all"


@dataclass(frozen=True)
class Partitioning:
    """A partition column's name and value expression. ``only`` is set when a writer targets a static partition."""

    name: str
    value: Callable[[], Column]
    only: str | None = None

    def column(self) -> Column:
        return coalesce(self.value().cast("string"), lit(NULL_PARTITION)).alias(
            self.name
        )


def single_partition(name: str, partition: str) -> Partitioning:
    """Return a partitioning that writes all rows to one static partition, avoiding a shuffle."""
    return Partitioning(name, lambda: lit(partition), partition)


UNPARTITIONED = single_partition("part", _ONLY_PARTITION)


def by_month(name: str, day: str) -> Partitioning:
    return Partitioning(name, lambda: year_month(day))


def by_day(name: str, day: str) -> Partitioning:
    return Partitioning(name, lambda: col(day))


@dataclass(frozen=True)
class Commit:
    """A table's active ``slots``, high-water mark (feed ``day`` or stream ``batch``) and pending upserts."""

    schema: dict = field(default_factory=dict)
    partition_column: str = ""
    slots: dict[str, int] = field(default_factory=dict)
    day: str | None = None
    batch: int | None = None
    pending: int = 0
    keys: Sequence[str] = ()
    version: str | None = None


class CommittedTable:
    """A table at ``path``, backed by a commit log. ``partitioning`` is only required for writes."""

    def __init__(
        self, spark: SparkSession, path: str, partitioning: Partitioning = UNPARTITIONED
    ):
        self.spark = spark
        self.path = path
        self.partitioning = partitioning
        self._journal = Journal(spark, f"{path}/_commits")
        self._commit = Commit(**self._journal.last() or {})

    @property
    def exists(self) -> bool:
        return bool(self._commit.schema)

    @property
    def partitions(self) -> list[str]:
        return sorted(self._commit.slots)

    @property
    def schema(self) -> StructType:
        if not self.exists:
            raise FileNotFoundError(f"nothing has been committed to {self.path}")
        return StructType.fromJson(self._commit.schema)

    @property
    def day(self) -> date | None:
        return date.fromisoformat(self._commit.day) if self._commit.day else None

    def has_day(self, day: date | None) -> bool:
        """Return whether the table is loaded through feed date ``day``. None means the initial export."""
        return self.exists and (self.day or date.min) >= (day or date.min)

    def has_batch(self, batch: int) -> bool:
        return self._commit.batch is not None and self._commit.batch >= batch

    def read(
        self, where: Column | str | None = None, *, with_partition: bool = False
    ) -> DataFrame:
        """Read the committed rows. A ``where`` filter on the partition column enables partition pruning."""
        df = self._with_pending(self._scan()) if self._commit.pending else self._scan()
        df = df if where is None else df.where(where)
        return df if with_partition else df.drop(self._commit.partition_column)

    def read_partitions(self, partitions: Collection[str]) -> DataFrame:
        """Read committed rows from ``partitions``. Skips listing other partitions unless upserts are pending."""
        column = self._commit.partition_column
        if self._commit.pending:
            return self.read(col(column).isin(*partitions))
        return self._scan(partitions).drop(column)

    def read_from(self, start: str) -> DataFrame:
        """Read committed rows from non-null partitions >= ``start``. Only versioned upserts scan earlier ones."""
        column = self._commit.partition_column
        partitions_in_range = [
            partition
            for partition in self.partitions
            if start <= partition != NULL_PARTITION
        ]
        df = self._scan(None if self._commit.version else partitions_in_range)
        df = self._with_pending(df) if self._commit.pending else df
        return df.where((col(column) >= start) & (col(column) != NULL_PARTITION)).drop(
            column
        )

    def replace(
        self, rows: DataFrame, day: date | None = None, batch: int | None = None
    ) -> None:
        """Overwrite the whole table, including its schema."""
        self._write(rows, self.partitions, _format_day(day), batch)

    def replace_partitions(
        self, rows: DataFrame, day: date | None = None, batch: int | None = None
    ) -> None:
        """Overwrite only the partitions present in ``rows``."""
        rows = self._conform(rows)
        self.compact()
        self._write(rows, (), _format_day(day), batch)

    def upsert(
        self,
        changes_df: DataFrame,
        keys: Sequence[str],
        version: str | None = None,
        *,
        day: date | None = None,
        batch: int | None = None,
        merge_after: int = 1,
    ) -> None:
        """Replace all rows for each changed key. With a ``version`` column, keep the rows with the highest version.

        Changes must have non-null keys. They are written alongside the partitions and merged on read, then
        compacted together once ``merge_after`` upserts are pending. Scattered keys affect most partitions,
        so a higher threshold makes writes much cheaper, at the cost of a join on every read.
        """
        pending_df = self._conform(changes_df).select("*", self.partitioning.column())
        if not self.exists:
            self.replace(changes_df.limit(0))
        if (self._commit.keys, self._commit.version) != (list(keys), version):
            self.compact()
        self._journal.require_current()
        pending_df.write.parquet(
            f"{self.path}/{_PENDING}={self._commit.pending}", mode="overwrite"
        )
        progress = {
            "day": _format_day(day),
            "batch": batch,
            "pending": self._commit.pending + 1,
        }
        self._record(
            replace(self._commit, **progress, keys=list(keys), version=version)
        )
        if self._commit.pending >= merge_after:
            self.compact()

    def compact(self) -> None:
        """Merge pending upserts into the affected partitions. The table's logical contents do not change."""
        if self._commit.pending:
            affected_partitions = self._partitions_touched()
            merged_df = self._with_pending(self._scan(affected_partitions)).drop(
                self._commit.partition_column
            )
            self._write(
                self._conform(merged_df),
                affected_partitions,
                self._commit.day,
                self._commit.batch,
            )

    def _conform(self, rows: DataFrame) -> DataFrame:
        if not self.exists:
            return rows
        if self.partitioning.name != self._commit.partition_column:
            raise ValueError(
                f"{self.path} is partitioned by {self._commit.partition_column}"
            )
        return enforce_schema(rows, self.schema, self.path)

    def _load(self, folders: Sequence[str]) -> DataFrame:
        schema = self.schema.add(self._commit.partition_column, StringType())
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*[f"{self.path}/{folder}" for folder in folders]).drop(
            "slot"
        )

    def _scan(self, partitions: Collection[str] | None = None) -> DataFrame:
        column = self._commit.partition_column
        slots = self._commit.slots
        selected_partitions = [
            partition
            for partition in slots
            if partitions is None or partition in partitions
        ]
        return self._load(
            [
                f"slot={slots[partition]}/{column}={partition}"
                for partition in selected_partitions
            ]
        )

    def _pending(self) -> DataFrame:
        return self._load(
            [f"{_PENDING}={index}" for index in range(self._commit.pending)]
        )

    def _with_pending(self, base_df: DataFrame) -> DataFrame:
        keys = self._commit.keys
        version = self._commit.version
        pending_df = self._pending()
        candidate_df, unchanged_df = split_by_possible_match(base_df, pending_df, keys)
        if version:
            return upsert_newer(
                candidate_df, pending_df.drop(_PENDING), keys, version
            ).unionByName(unchanged_df)
        sequenced_df = pending_df.withColumn(_PENDING, col(_PENDING).cast("int"))
        changes_df = (
            keep_latest_version(sequenced_df, keys, _PENDING)
            if self._commit.pending > 1
            else pending_df
        )
        return upsert(candidate_df, changes_df.drop(_PENDING), keys).unionByName(
            unchanged_df
        )

    def _partitions_touched(self) -> list[str]:
        column = self._commit.partition_column
        changes_df = self._pending()
        matched_df = prefiltered_semi_join(self._scan(), changes_df, self._commit.keys)
        return [
            row[0]
            for row in matched_df.select(column)
            .union(changes_df.select(column))
            .distinct()
            .collect()
        ]

    def _write(
        self,
        rows: DataFrame,
        partitions_to_clear: Collection[str],
        day: str | None,
        batch: int | None,
    ) -> None:
        # With stale commit metadata, an active slot would be mistaken for an inactive one.
        self._journal.require_current()
        column = self.partitioning.name
        active_slots = self._commit.slots
        if static_partition := self.partitioning.only:
            written_partitions = [static_partition]
            folder = f"slot={1 - active_slots.get(static_partition, 1)}/{column}={static_partition}"
            rows.write.parquet(f"{self.path}/{folder}", mode="overwrite")
        else:
            written_partitions = self._write_to_idle_slots(rows)
        slots = {
            partition: slot
            for partition, slot in active_slots.items()
            if partition not in partitions_to_clear
        }
        slots.update(
            {
                partition: 1 - active_slots.get(partition, 1)
                for partition in written_partitions
            }
        )
        self._record(Commit(rows.schema.jsonValue(), column, slots, day, batch))

    def _write_to_idle_slots(self, rows: DataFrame) -> list[str]:
        column = self.partitioning.name
        active_slots = self._commit.slots
        idle_slot = (
            col(column)
            .isin([partition for partition, slot in active_slots.items() if slot == 0])
            .cast("int")
        )
        observation = Observation()
        (
            rows.select("*", self.partitioning.column())
            # Rebalance to avoid small files and to split partitions that are too large for one task.
            .hint("rebalance", column)
            .withColumn("slot", idle_slot)
            .observe(observation, collect_set(column).alias("partitions"))
            .write.option("partitionOverwriteMode", "dynamic")
            .parquet(self.path, mode="overwrite", partitionBy=["slot", column])
        )
        return observation.get["partitions"]

    def _record(self, commit: Commit) -> None:
        self._journal.append(asdict(commit))
        self._commit = commit


def _format_day(day: date | None) -> str | None:
    return day.isoformat() if day else None
