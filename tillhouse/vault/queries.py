"""Queries that build Data Vault tables from a feed directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.catalog import open_tables
from tillhouse.operators.frames import union_all
from tillhouse.sources.feeds import FeedFolder
from tillhouse.sources.warehouse import Warehouse
from tillhouse.vault import reports

# A fixed default keeps these results reproducible; jobs use their own run timestamp.
LOAD_TIME = datetime(2026, 1, 3, 6, tzinfo=UTC)


def vault_hubs(
    spark: SparkSession, feed_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Return the union of the customer, order and product hubs."""
    tables = open_tables(spark, feed_dir, load_time=load_time)
    return union_all(
        tables[name]
        .select(lit(name).alias("hub_name"), "*")
        .withColumnRenamed(f"{name}_hk", "hub_hk")
        for name in ("hub_customer", "hub_order", "hub_product")
    )


def link_sale(
    spark: SparkSession, feed_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Return the link from each order line to its source customer, product and order."""
    return open_tables(spark, feed_dir, load_time=load_time)["link_sale"]


def link_payment(
    spark: SparkSession, feed_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Return the link from payment attempts to their orders."""
    return open_tables(spark, feed_dir, load_time=load_time)["link_payment"]


def link_same_as(
    spark: SparkSession, feed_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Return the same-as link from merged customer IDs to their survivor IDs."""
    return open_tables(spark, feed_dir, load_time=load_time)["link_same_as"]


def sat_customer(
    spark: SparkSession, feed_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Return the name, location, sign-up time and hash diff for each raw customer row."""
    return open_tables(spark, feed_dir, load_time=load_time)["sat_customer"]


def sat_product(
    spark: SparkSession, feed_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Return the descriptive attributes, prices and hash diff for each product row."""
    return open_tables(spark, feed_dir, load_time=load_time)["sat_product"]


def sat_sale(
    spark: SparkSession, feed_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Return the measures and hash diff for each order line."""
    return open_tables(spark, feed_dir, load_time=load_time)["sat_sale"]


def sat_payment(
    spark: SparkSession, feed_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Return the amount, outcome and hash diff for each payment attempt."""
    return open_tables(spark, feed_dir, load_time=load_time)["sat_payment"]


def vault_revenue_by_customer(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compute gross revenue per resolved customer using only vault tables."""
    tables = open_tables(spark, feed_dir)
    return reports.revenue_by_customer(
        tables["link_sale"],
        tables["sat_sale"],
        tables["hub_customer"],
        tables["link_same_as"],
    )
