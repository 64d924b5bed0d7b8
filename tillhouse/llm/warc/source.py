"""The ``warc`` Python data source, which reads and writes one row per WARC record."""

from __future__ import annotations

import heapq
import io
import math
import operator
import re
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from gzip import BadGzipFile
from http.client import responses
from itertools import chain
from uuid import uuid4

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as api
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.batches import SLICE_BYTES, slice_batches
from tillhouse.llm.folders import SharedFolder
from tillhouse.llm.shipping import ship_library
from tillhouse.llm.warc.records import (
    CorruptArchiveError,
    Record,
    encode_headers,
    encode_record,
    gzip_member,
    read_records,
)

# Maps column names to WARC header fields. Page-ID is a custom field that identifies the record's source row.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "profile": "WARC-Profile",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
    "content_length": "Content-Length",
    "page_id": "Page-ID",
}
HTTP_COLUMNS = {"http_status": "long", "http_content_type": "string"}
COLUMNS = {
    "file": "string",
    **dict.fromkeys(HEADER_COLUMNS, "string"),
    "content_length": "long",
    "page_id": "long",
    "headers": "map<string,string>",
    **HTTP_COLUMNS,
    "payload": "binary",
}

COMPARISONS = {
    api.EqualTo: operator.eq,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.In: lambda value, choices: value in choices
    or (None if None in choices else False),
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
}

PARTITION_BYTES = 128 << 20
FILE_BYTES = 128 << 20
BATCH_ROWS = 4096


def read_warc(
    spark: SparkSession,
    path: str,
    where: Column | str | None = None,
    columns: Sequence[str] = tuple(COLUMNS),
    *,
    skip_damaged: bool = False,
) -> DataFrame:
    """Read records matching ``where`` from a ``.warc`` or ``.warc.gz`` file, or from all such files under a folder.

    Filters on header columns are evaluated before a record's content block is decoded, and payloads are decoded only
    if ``columns`` or ``where`` references ``payload``. Missing headers are null; a folder with no archives yields no
    rows. A corrupt file raises an error unless ``skip_damaged`` is set, in which case it is read up to the corruption.
    """
    # Spark does not prune columns for Python data sources, so request only those that may be needed.
    filter_columns = [
        name for name in re.findall(r"\w+", str(where).lower()) if name in COLUMNS
    ]
    read_columns = dict.fromkeys([*columns, *filter_columns])
    reader = (
        _register_data_source(spark)
        .read.format("warc")
        .schema(", ".join(f"{name} {COLUMNS[name]}" for name in read_columns))
    )
    records = reader.load(
        SharedFolder.qualified(spark, path).uri,
        pushdown=True,
        skip_damaged=skip_damaged,
        min_partitions=spark.sparkContext.defaultParallelism,
    )
    # Spark 4.1 reuses the filters last pushed into a Python data source for all later scans of the same DataFrame.
    # A nondeterministic filter acts as a pushdown barrier, so only ``where`` reaches the source.
    return (
        (records if where is None else records.where(where))
        .where(spark_partition_id() >= 0)
        .select(*columns)
    )


def write_warc(
    records: DataFrame,
    path: str,
    *,
    compress: bool = True,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Append records to a folder in files of about ``file_bytes``. Files are committed once all tasks succeed.

    ``record_type``, ``record_id``, ``date`` and ``payload`` are required. Rows with an ``http_status`` get HTTP headers
    prepended to the payload. Null headers are omitted, null payloads are written empty, and unknown columns are ignored.
    """
    spark = _register_data_source(records.sparkSession)
    write_columns = [
        name
        for name in records.columns
        if name in {*HEADER_COLUMNS, *HTTP_COLUMNS, "payload"}
    ]
    writer = records.select(*write_columns).write.format("warc").mode("append")
    writer.save(
        SharedFolder.qualified(spark, path).uri,
        compress=compress,
        file_bytes=file_bytes,
    )


class WarcSource(api.DataSource):
    """WARC data source that takes the arguments of :func:`read_warc` and :func:`write_warc` as options.

    Filter pushdown requires the ``pushdown`` option. Enable it only if every scan of the loaded DataFrame uses the
    same filters, as :func:`read_warc` guarantees.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(f"{name} {data_type}" for name, data_type in COLUMNS.items())

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError(
                "archives are never overwritten; append to the folder or name a new one"
            )
        if missing_columns := {"record_type", "record_id", "date", "payload"} - set(
            schema.names
        ):
            raise ValueError(f"records need the columns {sorted(missing_columns)}")
        return WarcWriter(self.options)


class WarcReader(api.DataSourceReader):
    def __init__(self, schema: StructType, options: Mapping[str, str]):
        self.schema, self.options = schema, dict(options)
        self.folder = SharedFolder(options["path"])
        self.conditions: list[api.Filter] = []

    def pushFilters(self, filters: list[api.Filter]) -> Iterable[api.Filter]:
        if self.options.get("pushdown") == "true":
            pushable = [
                predicate
                for predicate in filters
                if _get_filter_column(predicate) not in ("headers", "payload")
            ]
            self.conditions = sorted(
                pushable,
                key=lambda predicate: _get_filter_column(predicate) in HTTP_COLUMNS,
            )
        return [predicate for predicate in filters if predicate not in self.conditions]

    def partitions(self) -> list[api.InputPartition]:
        """Assign whole files, largest first, to the currently smallest partition. Filters on ``file`` prune files."""
        file_filters = [
            predicate
            for predicate in self.conditions
            if _get_filter_column(predicate) == "file"
        ]
        sizes = {
            name: size
            for name, size in self.folder.file_sizes().items()
            if (not name or name.endswith((".warc", ".warc.gz")))
            and all(_evaluate_filter(predicate, name) for predicate in file_filters)
        }
        partitions_by_size = math.ceil(
            sum(sizes.values())
            / int(self.options.get("partition_bytes", PARTITION_BYTES))
        )
        target_partitions = max(
            partitions_by_size, int(self.options.get("min_partitions", 1))
        )
        partition_heap = [
            (0, partition_id, [])
            for partition_id in range(max(min(target_partitions, len(sizes)), 1))
        ]
        for name in sorted(sizes, key=lambda name: (-sizes[name], name)):
            assigned_bytes, partition_id, file_names = partition_heap[0]
            file_names.append(name)
            heapq.heapreplace(
                partition_heap, (assigned_bytes + sizes[name], partition_id, file_names)
            )
        return [api.InputPartition(file_names) for _, _, file_names in partition_heap]

    def read(self, partition: api.InputPartition) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self.schema)
        rows = []
        batch_bytes = 0
        for row in chain.from_iterable(map(self._rows, partition.value)):
            rows.append(row)
            batch_bytes += len(row.get("payload", b""))
            if batch_bytes >= SLICE_BYTES or len(rows) >= BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _rows(self, file_name: str) -> Iterator[dict]:
        filters = [
            (predicate, _make_column_getter(_get_filter_column(predicate), file_name))
            for predicate in self.conditions
        ]
        getters = {
            column: _make_column_getter(column, file_name)
            for column in self.schema.names
        }
        try:
            with self.folder.open_input(file_name) as file:
                for record in read_records(io.BufferedReader(file, 1 << 18)):
                    if all(
                        _evaluate_filter(predicate, getter(record))
                        for predicate, getter in filters
                    ):
                        yield {
                            column: getter(record) for column, getter in getters.items()
                        }
        except (CorruptArchiveError, BadGzipFile, EOFError, zlib.error) as error:
            if self.options.get("skip_damaged") != "true":
                raise CorruptArchiveError(
                    f"{self.folder.uri}/{file_name}: {error}"
                ) from error


@dataclass
class WarcCommitMessage(api.WriterCommitMessage):
    names: list[str]


class WarcWriter(api.DataSourceArrowWriter):
    """Writes temporary ``.draft`` files, which readers ignore. Commit renames only those of accepted task attempts."""

    def __init__(self, options: Mapping[str, str]):
        self.folder = SharedFolder(options["path"])
        self.compress = options.get("compress", "true") == "true"
        self.file_bytes = int(options.get("file_bytes", FILE_BYTES))
        self.folder.create()

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        rows = chain.from_iterable(
            batch.to_pylist() for batch in slice_batches(iterator, "payload")
        )
        prefix = f"part-{TaskContext.get().partitionId():06d}-{uuid4().hex}"
        file_names = []
        for first_row in rows:
            file_names.append(
                f"{prefix}-{len(file_names):04d}.warc{'.gz' if self.compress else ''}"
            )
            with self.folder.open_output(f"{file_names[-1]}.draft") as file:
                bytes_written = 0
                for row in chain([first_row], rows):
                    bytes_written += file.write(
                        gzip_member(_encode_row(row))
                        if self.compress
                        else _encode_row(row)
                    )
                    if bytes_written >= self.file_bytes:
                        break
        return WarcCommitMessage(file_names)

    def commit(self, messages: list[WarcCommitMessage]) -> None:
        for name in chain.from_iterable(message.names for message in messages):
            self.folder.rename(f"{name}.draft", name)


def _register_data_source(spark: SparkSession) -> SparkSession:
    ship_library(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark


def _encode_row(row: dict) -> bytes:
    headers = {field: row.get(column) for column, field in HEADER_COLUMNS.items()}
    block = row["payload"] or b""
    if status := row.get("http_status"):
        headers["Content-Type"] = "application/http; msgtype=response"
        http_headers = {"Content-Type": row.get("http_content_type")}
        block = (
            encode_headers(
                f"HTTP/1.1 {status} {responses.get(status, '')}", http_headers
            )
            + block
        )
    return encode_record(headers, block)


def _make_column_getter(column: str, file_name: str) -> Callable[[Record], object]:
    if field := HEADER_COLUMNS.get(column, "").lower():
        if COLUMNS[column] == "long":
            return lambda record: _parse_int(record.headers.get(field, ""))
        return lambda record: record.headers.get(field)
    return {
        "file": lambda record: file_name,
        "headers": lambda record: record.headers,
        "http_status": lambda record: record.http[0],
        "http_content_type": lambda record: record.http[1].get("content-type"),
        "payload": lambda record: record.payload,
    }[column]


def _parse_int(text: str) -> int | None:
    return int(text) if text.removeprefix("-").isdecimal() else None


def _get_filter_column(predicate: api.Filter) -> str:
    return (
        _get_filter_column(predicate.child)
        if isinstance(predicate, api.Not)
        else predicate.attribute[0]
    )


def _evaluate_filter(predicate: api.Filter, value: object) -> bool | None:
    """Evaluate a filter using SQL three-valued logic, where a comparison with null returns ``None``."""
    match predicate:
        case api.Not():
            return (
                None
                if (child_result := _evaluate_filter(predicate.child, value)) is None
                else not child_result
            )
        case api.IsNull():
            return value is None
        case api.IsNotNull():
            return value is not None
        case api.EqualNullSafe():
            return value == predicate.value
    return (
        None if value is None else COMPARISONS[type(predicate)](value, predicate.value)
    )
