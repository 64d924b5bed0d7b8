"""Convert a table of web pages to WARC records, deduplicating identical payloads."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    isnull,
    length,
    lit,
    md5,
    regexp_replace,
    sha2,
    struct,
    to_json,
    when,
)

from tillhouse.llm.columns import empty_if_null
from tillhouse.operators.joins import join_lookup

# Below this payload size, a revisit record saves no space.
MIN_REVISIT_BYTES = 100
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def page_records(
    pages: DataFrame,
    date: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Build one record per page (``page_id``, ``url``, ``html``) for ``write_warc``; ``date`` defaults to now.

    Among pages with an identical payload of at least ``min_revisit_bytes``, the one with the smallest id becomes a
    ``response`` and the others become ``revisit`` records that refer to it. Payloads are never truncated.

    Null html becomes an empty payload, and a null url or id omits that header. Null ids sort last, and ties are
    broken by record id. Exact duplicate rows produce duplicate records. Other columns are ignored, and empty
    input produces no records.
    """
    payloads = pages.select(
        "page_id",
        col("url").alias("target_uri"),
        empty_if_null("html").cast("binary").alias("payload"),
    )
    records = payloads.withColumn("digest", sha2("payload", 256)).withColumn(
        "record_id", _record_id()
    )
    originals = (
        records.where(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.min(struct(isnull("page_id"), "page_id", "record_id")).alias("first"),
            count("*").alias("pages"),
        )
        .where(col("pages") > 1)
        .select("digest", col("first.record_id").alias("original"))
    )
    is_revisit = col("record_id") != col("original")
    return join_lookup(records, originals, ["digest"], "left").select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        "record_id",
        lit(f"{(date or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}").alias(
            "date"
        ),
        "target_uri",
        concat(lit("sha256:"), "digest").alias("payload_digest"),
        when(is_revisit, IDENTICAL_PAYLOAD).alias("profile"),
        when(is_revisit, col("original")).alias("refers_to"),
        "page_id",
        lit(200).alias("http_status"),
        lit("text/html; charset=utf-8").alias("http_content_type"),
        when(is_revisit, None).otherwise(col("payload")).alias("payload"),
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Add an ``original`` struct with the ``columns`` of the response that each revisit refers to.

    A response resolves to itself. The struct is null if the referenced response is not in ``records``.
    """
    responses = (
        records.where(col("record_type") == "response")
        .select(
            col("record_id").alias("original_id"), struct(*columns).alias("original")
        )
        .dropDuplicates(["original_id"])
    )
    keyed_records = records.drop("original").withColumn(
        "original_id", coalesce("refers_to", "record_id")
    )
    return join_lookup(keyed_records, responses, ["original_id"], "left").drop(
        "original_id"
    )


def _record_id() -> Column:
    """Build a deterministic, name-based UUID so that a retried task writes the same ids."""
    hex_digest = md5(to_json(struct("page_id", "target_uri", "digest")))
    return regexp_replace(
        hex_digest, "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
