"""Queries that build the star schema tables from a feed folder."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.catalog import open_tables
from tillhouse.sources.scratch import stage_aggregation
from tillhouse.star import dimensions

# The columns that reports drill down on.
DATE_COLUMNS = {
    "dim_calendar": ["calendar_day"],
    "dim_customer": ["signup_date"],
    "fact_sales": ["order_time"],
    "customer_features": ["signup_date", "last_order_day"],
}


def dim_customer(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return deduplicated customers and the unknown member, validated against the declared schema."""
    return open_tables(spark, feed_dir)["dim_customer"]


def dim_product(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return all products with null categories defaulted, validated against the declared schema."""
    return open_tables(spark, feed_dir)["dim_product"]


def fact_sales(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return amount, cost and margin per order line, validated against the declared schema."""
    return open_tables(spark, feed_dir)["fact_sales"]


def fact_payments(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return payment attempts enriched with order attributes, validated against the declared schema."""
    return open_tables(spark, feed_dir)["fact_payments"]


def customer_features(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return recency, frequency and monetary (RFM) features per customer."""
    return open_tables(spark, feed_dir)["customer_features"]


def product_features(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return sales volume, revenue and margin per product."""
    return stage_aggregation(open_tables(spark, feed_dir)["product_features"])


def date_hierarchy(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return year, quarter, month and day for every date in the years spanned by the model's date columns."""
    return dimensions.date_hierarchy(open_tables(spark, feed_dir), DATE_COLUMNS)
