"""Queries that backfill each streaming job from a feed folder and return its output table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.catalog import Tables
from tillhouse.plans.loads import SALES
from tillhouse.sources.feeds import (
    CUSTOMERS,
    ORDER_LINES,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    FeedFolder,
)
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.customers import CUSTOMER_SURVIVORS, maintain_survivors
from tillhouse.streaming.orders import CURRENT_ORDERS, maintain_orders
from tillhouse.streaming.payments import (
    DOUBLE_CHARGES,
    ORDER_PAYMENTS,
    maintain_double_charges,
    match_order_payments,
)
from tillhouse.streaming.products import PRODUCT_CHANGES, publish_product_changes
from tillhouse.streaming.replay import replay_by_day, replay_unordered, stateful_session
from tillhouse.streaming.revenue import DAILY_REVENUE, maintain_daily_revenue
from tillhouse.streaming.runtime import streaming_session
from tillhouse.streaming.sales import SALES_LOOKUPS, maintain_sales, read_streamed_sales

BATCHES = 3


def stream_order_upsert(
    spark: SparkSession, feed_dir: str, num_batches: int = BATCHES
) -> DataFrame:
    """Stream all order updates on top of the initial export and return the latest version of each order."""
    feeds = FeedFolder(spark, feed_dir)
    warehouse = Warehouse(spark)
    job = partial(
        maintain_orders, first_export=feeds.first_export(ORDERS), warehouse=warehouse
    )
    replay_unordered(spark, feeds.deliveries(ORDERS), num_batches, job)
    return warehouse[CURRENT_ORDERS]


def stream_daily_revenue(
    spark: SparkSession, feed_dir: str, num_batches: int = BATCHES
) -> DataFrame:
    """Stream all order lines and return revenue and margin per order day and channel."""
    lines = FeedFolder(spark, feed_dir).first_export(ORDER_LINES)
    warehouse = Warehouse(spark)
    job = partial(
        maintain_daily_revenue,
        feed_dir=feed_dir,
        warehouse=warehouse,
        follow_deliveries=False,
    )
    replay_unordered(streaming_session(spark), lines, num_batches, job)
    return warehouse[DAILY_REVENUE]


def stream_sales_fact(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Stream all order and line updates on top of the initial exports and return the sales fact."""
    feeds = FeedFolder(spark, feed_dir)
    warehouse = Warehouse(spark)
    static_tables = Tables(feeds, feeds.last_day(*SALES.feeds)).stage(*SALES_LOOKUPS)
    sources = [feeds.deliveries(ORDERS), feeds.deliveries(ORDER_LINES)]
    job = partial(maintain_sales, tables=static_tables, warehouse=warehouse)
    replay_by_day(spark, sources, feeds.feed_days(ORDERS, ORDER_LINES), job)
    return read_streamed_sales(warehouse)


def stream_payment_retries(
    spark: SparkSession, feed_dir: str, num_batches: int = BATCHES
) -> DataFrame:
    """Stream all payment attempts and return the orders that were charged more than once."""
    attempts = FeedFolder(spark, feed_dir).first_export(PAYMENTS)
    warehouse = Warehouse(spark)
    job = partial(maintain_double_charges, warehouse=warehouse)
    replay_unordered(stateful_session(spark), attempts, num_batches, job)
    return warehouse[DOUBLE_CHARGES]


def stream_order_payments(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Stream orders and payment attempts and return the pairs that match within the join window."""
    feeds = FeedFolder(spark, feed_dir)
    warehouse = Warehouse(spark)
    sources = [feeds.deliveries(ORDERS), feeds.deliveries(PAYMENTS)]
    job = partial(match_order_payments, warehouse=warehouse)
    replay_by_day(
        stateful_session(spark), sources, feeds.feed_days(ORDERS, PAYMENTS), job
    )
    return warehouse[ORDER_PAYMENTS]


def stream_customer_survivors(
    spark: SparkSession, feed_dir: str, num_batches: int = BATCHES
) -> DataFrame:
    """Stream all sign-ups and return the survivor id for each email."""
    signups = FeedFolder(spark, feed_dir).first_export(CUSTOMERS)
    warehouse = Warehouse(spark)
    replay_unordered(
        stateful_session(spark),
        signups,
        num_batches,
        partial(maintain_survivors, warehouse=warehouse),
    )
    return warehouse[CUSTOMER_SURVIVORS]


def stream_product_changes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Stream all catalogue exports and return every price, cost or status change."""
    feeds = FeedFolder(spark, feed_dir)
    warehouse = Warehouse(spark)
    job = partial(publish_product_changes, warehouse=warehouse)
    replay_by_day(spark, [feeds.deliveries(PRODUCTS)], feeds.feed_days(PRODUCTS), job)
    return warehouse[PRODUCT_CHANGES]
