"""Data quality checks and audits for a feed folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.catalog import Tables, open_tables
from tillhouse.plans.loads import SALES, catch_up_fact
from tillhouse.quality import audits
from tillhouse.quality.checks import Check, violation_rows
from tillhouse.quality.suites import CLEANED_CHECKS, MART_CHECKS, VAULT_CHECKS
from tillhouse.sources.archive import archived_files
from tillhouse.sources.feeds import ORDERS, FeedFolder
from tillhouse.sources.scratch import stage_aggregation
from tillhouse.sources.warehouse import Warehouse


def check_violation_rows(
    spark: SparkSession, feed_dir: str, checks: Sequence[Check] = CLEANED_CHECKS
) -> DataFrame:
    """Return the ID and invalid value of every cleaned row that violates a check."""
    return violation_rows(open_tables(spark, feed_dir), checks)


def orphan_order_causes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Report why orders reference customers that are missing from the cleaned table."""
    tables = open_tables(spark, feed_dir)
    return audits.orphan_order_causes(
        tables["clean_orders"], tables["clean_customers"], tables["raw_customers"]
    )


def duplicate_emails(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each email shared by multiple sign-ups, with its sign-up count."""
    return audits.duplicate_emails(open_tables(spark, feed_dir)["raw_customers"])


def duplicate_email_audit(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the raw sign-up rows that share an email, sorted by email."""
    return audits.duplicate_email_audit(open_tables(spark, feed_dir)["raw_customers"])
