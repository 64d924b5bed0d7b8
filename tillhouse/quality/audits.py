"""Audit reports that help feed owners diagnose and fix data quality issues."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    spark_partition_id,
    when,
)

from tillhouse.functions.parsing import PARSERS
from tillhouse.functions.text import is_missing, lower_trimmed
from tillhouse.operators.duplicates import find_duplicate_keys
from tillhouse.operators.frames import create_literal_df
from tillhouse.operators.joins import drop_null_keys, join_lookup
from tillhouse.operators.ranking import with_rank
from tillhouse.sources.feeds import CUSTOMERS, FEEDS, Feed
from tillhouse.sources.landing import Landing


def duplicate_emails(raw_customers: DataFrame) -> DataFrame:
    """Return the emails that occur in more than one row after trimming and lowercasing."""
    emails = drop_null_keys(raw_customers, ["email"])
    return find_duplicate_keys(
        emails, [lower_trimmed("email").alias("email")], "email_rows"
    )


def duplicate_email_audit(raw_customers: DataFrame) -> DataFrame:
    """Return the raw rows for each duplicate email, ranked and sorted by the unparsed sign-up date."""
    report_columns = [
        "customer_id",
        "last_name",
        "first_name",
        "country",
        "signup_date",
    ]
    signups = raw_customers.select(
        lower_trimmed("email").alias("email"), *report_columns
    )
    duplicates = join_lookup(signups, duplicate_emails(raw_customers), ["email"])
    return (
        with_rank(duplicates, "signup_date", "signup_rank", keys=["email"])
        # Salt the sort key with the partition ID so that even identical rows can be spread across tasks.
        .withColumn("_partition", spark_partition_id())
        .orderBy("email", "signup_date", "customer_id", "_partition")
        .drop("_partition")
    )


def orphan_order_causes(
    orders: DataFrame, customers: DataFrame, raw_customers: DataFrame
) -> DataFrame:
    """Classify each customer ID found in ``orders`` but not in ``customers`` as ``merged`` or ``unknown``."""
    raw_customer_ids = raw_customers.select(
        CUSTOMERS.typed("customer_id"), lit("merged").alias("cause")
    ).distinct()
    return (
        drop_null_keys(orders, ["customer_id"])
        .groupBy("customer_id")
        .agg(
            count("*").alias("order_rows"),
            F.min("order_day").alias("first_order_day"),
            F.max("order_day").alias("last_order_day"),
        )
        .join(customers.select("customer_id").distinct(), "customer_id", "left_anti")
        .join(raw_customer_ids, "customer_id", "left")
        .fillna({"cause": "unknown"})
        .select(
            "customer_id", "cause", "order_rows", "first_order_day", "last_order_day"
        )
    )


def find_feed_schema_mismatches(
    landing: Landing, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Return the missing, extra and mistyped columns of each landed file whose name matches a feed."""
    spark = landing.headers.sparkSession
    # Both lookups hold only schema metadata declared in code, so they are safe to broadcast.
    expected_columns = create_literal_df(
        spark,
        [(feed.name, feed.columns) for feed in feeds],
        "table_name string, declared array<string>",
    )
    expected_types = create_literal_df(
        spark,
        [
            (feed.name, name, feed.column_types[name])
            for feed in feeds
            for name in feed.columns_of(*PARSERS)
        ],
        "table_name string, column_name string, declared_type string",
    )
    missing = array_except("declared", "header")
    extra = array_except("header", "declared")
    header_mismatches = (
        landing.headers.join(broadcast(expected_columns), "table_name")
        .unpivot(
            "file_path",
            [missing.alias("missing"), extra.alias("extra")],
            "problem",
            "names",
        )
        .select("file_path", explode("names").alias("column_name"), "problem")
    )
    is_unparseable = coalesce(
        *[
            when(col("declared_type") == type_name, parse("value").isNull())
            for type_name, parse in PARSERS.items()
        ]
    )
    type_mismatches = (
        landing.cells()
        .join(broadcast(expected_types), ["table_name", "column_name"])
        .where(~is_missing("value") & is_unparseable)
        .groupBy("file_path", "column_name")
        .agg(lit("mistyped").alias("problem"), count("*").alias("bad_values"))
    )
    return header_mismatches.unionByName(type_mismatches, allowMissingColumns=True)
