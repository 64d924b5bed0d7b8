"""Queries for the dashboard's cards and charts, computed from a feed folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.catalog import Tables, open_tables
from tillhouse.metrics import reports, slicing
from tillhouse.plans.loads import SALES
from tillhouse.session import AGGREGATION_SETTINGS, default_settings
from tillhouse.sources.feeds import CUSTOMERS, PRODUCTS, FeedFolder
from tillhouse.star.dimensions import FIRST_DAY, LAST_DAY


def governed_metrics(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the six governed metrics over all sales as a single row."""
    return slicing.query_metrics(open_tables(spark, feed_dir))


def metrics_by_time(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Aggregate the governed metrics by day, week, month, quarter and year."""
    return slicing.metrics_by_time(open_tables(spark, feed_dir)["fact_sales"])


def metrics_drilldown(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Aggregate the governed metrics at each level of the date hierarchy."""
    return slicing.metrics_drilldown(open_tables(spark, feed_dir)["fact_sales"])


def metrics_by_dimension(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Aggregate the governed metrics for active products by country, category, year and weekend flag."""
    group_by = [
        "customer.country",
        "product.category",
        "calendar.year_number",
        "calendar.is_weekend",
    ]
    active_filter = {"product.status": "actif"}
    return slicing.query_metrics(
        open_tables(spark, feed_dir), by=group_by, where=active_filter, from_feeds=True
    )


def calendar_daily_metrics(
    spark: SparkSession,
    feed_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Return the calendar dimension with daily governed revenue and orders, including days with no sales."""
    tables = open_tables(spark, feed_dir, first_day=first_day, last_day=last_day)
    metrics = ["governed_revenue", "governed_orders"]
    return slicing.metrics_by_calendar_day(
        tables["fact_sales"], tables["dim_calendar"], metrics
    )


def revenue_by_country(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Rank countries by governed revenue. Orders from unknown customers are grouped under null."""
    return reports.revenue_ranking(open_tables(spark, feed_dir), "customer.country")


def revenue_by_product(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Rank all product names by governed revenue."""
    return reports.revenue_ranking(open_tables(spark, feed_dir), "product.product_name")


def revenue_by_year(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Rank calendar years by governed revenue. Dates outside the calendar dimension are grouped under null."""
    return reports.revenue_ranking(open_tables(spark, feed_dir), "calendar.year_number")


def segment_revenue(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the customer or product count and the governed revenue, margin and orders per segment label."""
    with default_settings(spark, AGGREGATION_SETTINGS):
        return reports.segment_revenue(
            open_tables(spark, feed_dir).stage("fact_sales", "entity_labels")
        )


def payment_retry_impact(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Measure how much duplicate charges would inflate the collected amount, by payment method and channel."""
    return reports.payment_retry_impact(open_tables(spark, feed_dir)["fact_payments"])
