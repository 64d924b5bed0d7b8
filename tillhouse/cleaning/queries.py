"""Named queries that return the cleaned tables for a feed folder."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.catalog import open_tables
from tillhouse.cleaning import identity


def clean_customers(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return typed and normalized customers, deduplicated by email, with missing-value flags."""
    return open_tables(spark, feed_dir)["clean_customers"]


def clean_products(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return products with numeric prices and blank categories set to null."""
    return open_tables(spark, feed_dir)["clean_products"]


def clean_orders(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return orders with mixed-format timestamps parsed as UTC and codes lower-cased."""
    return open_tables(spark, feed_dir)["clean_orders"]


def clean_order_lines(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return order lines with integer ids and quantities. Unparseable values become null."""
    return open_tables(spark, feed_dir)["clean_order_lines"]


def clean_payments(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return payment attempts with flags for each order's first successful payment and its duplicates."""
    return open_tables(spark, feed_dir)["clean_payments"]


def identity_crosswalk(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the mapping from customer id to survivor id, used to retain the orders of merged customers."""
    return open_tables(spark, feed_dir)["identity_crosswalk"]


def identity_clusters(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the cluster of each customer id, based on shared emails and phones."""
    return identity.identity_clusters(open_tables(spark, feed_dir)["raw_customers"])
