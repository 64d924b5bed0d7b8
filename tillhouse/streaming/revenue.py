"""Revenue per order day and channel from a stream of order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from tillhouse.cleaning.tables import clean_order_lines
from tillhouse.metrics.definitions import measures_behind
from tillhouse.operators.joins import drop_null_keys
from tillhouse.sources.feeds import ORDERS, PRODUCTS, FeedFolder
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star.facts import with_line_measures
from tillhouse.streaming.lookups import OrderLookup, ProductLookup
from tillhouse.streaming.runtime import AVAILABLE_NOW, Trigger, start

DAILY_REVENUE = "daily_revenue"

_LAST_BATCH_TABLE = "daily_revenue_last_batch"
_GRAIN = ["order_day", "channel"]
_LINE_KEYS = ["order_id", "product_id"]
_MEASURES = measures_behind(["gross_revenue", "governed_revenue", "governed_margin"])


def maintain_daily_revenue(
    lines: DataFrame,
    feed_dir: str,
    warehouse: Warehouse,
    trigger: Trigger = AVAILABLE_NOW,
    *,
    follow_deliveries: bool = True,
) -> StreamingQuery:
    """Join raw order lines to the orders and products in ``feed_dir`` and aggregate them into ``daily_revenue``.

    Each batch uses the deliveries available so far, or only the initial exports if ``follow_deliveries`` is false.
    Lines with no matching order or product stay pending and are retried in every later batch, so none are dropped
    for arriving early or late. Each line is counted once, using its order's attributes at the time it is matched.

    A batch's totals and pending lines are committed atomically before the totals are merged into the table.
    """
    table = warehouse.committed(DAILY_REVENUE)
    last_batch = warehouse.state(_LAST_BATCH_TABLE)
    order_lookup = OrderLookup(warehouse, DAILY_REVENUE)
    product_lookup = ProductLookup()

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        feeds = FeedFolder(warehouse.spark, feed_dir)
        orders_as_of, prices_as_of = (
            feeds.last_day(feed) if follow_deliveries else None
            for feed in (ORDERS, PRODUCTS)
        )
        input_lines = drop_null_keys(clean_order_lines(batch_df), _LINE_KEYS).select(
            *_LINE_KEYS, "quantity", lit(1).alias("line_rows")
        )
        if last_batch.exists:
            input_lines = input_lines.unionByName(
                _select_pending_lines(last_batch.read())
            )
        prices = product_lookup.as_of(feeds, prices_as_of).withColumn(
            "has_product", lit(True)
        )
        # Spark cannot split a skewed bucket, so pre-aggregate to one row per order and product.
        lines_with_orders = order_lookup.join(
            _sum_by_keys(input_lines, _LINE_KEYS), feeds, orders_as_of
        )
        return _aggregate_matched_and_pending(
            with_line_measures(lines_with_orders.join(prices, "product_id", "left"))
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not last_batch.has_batch(batch_id):
            last_batch.replace(aggregate_batch(batch_df), batch=batch_id)
        if not table.has_batch(batch_id):
            totals = last_batch.read(isnull("order_id")).select(
                *_GRAIN, "line_rows", *_MEASURES
            )
            table.replace(
                (
                    _sum_by_keys(totals.unionByName(table.read()), _GRAIN)
                    if table.exists
                    else totals
                ),
                batch=batch_id,
            )

    return start(
        lines.writeStream.foreachBatch(process_batch), warehouse, DAILY_REVENUE, trigger
    )


def summarize_pending_revenue_lines(warehouse: Warehouse) -> DataFrame:
    """Return the count and total quantity of pending lines for each unmatched order and product pair."""
    return _select_pending_lines(warehouse.state(_LAST_BATCH_TABLE).read())


def _aggregate_matched_and_pending(sales: DataFrame) -> DataFrame:
    """Aggregate sales into matched totals (null ``order_id``) and pending lines (non-null ``order_id``)."""
    is_matched = isnotnull("has_order") & isnotnull("has_product")
    keys = [when(is_matched, col(name)).alias(name) for name in _GRAIN]
    keys += [when(~is_matched, col(name)).alias(name) for name in _LINE_KEYS]
    # Duplicate order or product keys fan out pending lines in the join; use max to avoid double counting them.
    return (
        sales.groupBy(*keys)
        .agg(
            F.sum("line_rows").alias("pairs"),
            F.max("line_rows").alias("line_rows"),
            F.max(when(~is_matched, col("quantity"))).alias("quantity"),
            *[measure.subtotal().alias(name) for name, measure in _MEASURES.items()],
        )
        .withColumn(
            "line_rows",
            when(isnull("order_id"), col("pairs")).otherwise(col("line_rows")),
        )
        .drop("pairs")
    )


def _select_pending_lines(batch_aggregates: DataFrame) -> DataFrame:
    return batch_aggregates.where(isnotnull("order_id")).select(
        *_LINE_KEYS, "quantity", "line_rows"
    )


def _sum_by_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in df.columns if name not in keys]
    )
