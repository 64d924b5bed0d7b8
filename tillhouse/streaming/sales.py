"""Maintain the sales fact table from the order and order line streams."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.catalog import Tables
from tillhouse.functions.dates import year_month
from tillhouse.operators.joins import drop_null_keys, prefiltered_semi_join
from tillhouse.session import BULK_SETTINGS, default_settings, run_concurrently
from tillhouse.sources.committed import Partitioning
from tillhouse.sources.feeds import ORDER_LINES
from tillhouse.sources.scratch import staged
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star.facts import (
    PRICE_COLUMNS,
    remap_order_customers,
    with_line_measures,
)
from tillhouse.star.schemas import FACT_SALES
from tillhouse.streaming.orders import order_versions
from tillhouse.streaming.runtime import (
    AVAILABLE_NOW,
    MERGE_AFTER_BATCHES,
    Trigger,
    start,
)

log = logging.getLogger(__name__)

SALES_LINES = "sales_lines"
SOLD = "sold"
WAITING = "waiting_for_order"
UNKNOWN_PRODUCT = "unknown_product"
# Static lookup tables, worth staging because every micro-batch reads them.
SALES_LOOKUPS = ("identity_crosswalk", "clean_products")

_MONTH_OR_STATE_PARTITIONING = Partitioning(
    "shelf",
    lambda: when(col("state") == SOLD, year_month("order_day")).otherwise(col("state")),
)


def maintain_sales(
    order_updates: DataFrame,
    line_updates: DataFrame,
    tables: Tables,
    warehouse: Warehouse,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a query that upserts into ``sales_lines``, bootstrapping from the initial exports if needed.

    ``tables`` provides the customer and product lookups. The latest version of each order and line is kept,
    regardless of arrival order. Each micro-batch recomputes its own lines and all lines of its orders, regardless
    of age. Every line has a ``state``, so a line whose order has not arrived or no longer matches is upserted
    like any other, leaving no stale rows.
    """
    orders = warehouse.state("sales_orders")
    lines = warehouse.state("sales_order_lines")
    sales = warehouse.committed(SALES_LINES, _MONTH_OR_STATE_PARTITIONING)
    initial_export = Tables(tables.feeds)
    null_date = lit(None).cast("date")
    bootstrap_specs = (orders, order_versions, "raw_orders"), (
        lines,
        _build_line_versions,
        "raw_order_lines",
    )
    with default_settings(warehouse.spark, BULK_SETTINGS):
        for table, build_versions, raw_table_name in bootstrap_specs:
            if not table.exists:
                table.replace(
                    build_versions(
                        initial_export[raw_table_name].withColumn(
                            "feed_date", null_date
                        )
                    )
                )
        if not sales.exists:
            sales.replace(_recompute_sales(lines.read(), orders.read(), tables))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_orders, new_lines = (
            batch_df.where(isnotnull(name)).select(f"{name}.*")
            for name in ("order", "line")
        )
        options = {"batch": batch_id, "merge_after": MERGE_AFTER_BATCHES}
        updates = [(orders, new_orders, ["order_id"]), (lines, new_lines, ["line_key"])]
        pending = [update for update in updates if not update[0].has_batch(batch_id)]
        run_concurrently(
            warehouse.spark,
            lambda update: update[0].upsert(*update[1:], "feed_date", **options),
            pending,
        )
        if sales.has_batch(batch_id):
            return
        all_lines = lines.read()
        changed = (
            prefiltered_semi_join(all_lines, new_orders, ["order_id"])
            .unionByName(new_lines)
            .select("line_key")
        )
        with staged(changed) as keys, staged(
            prefiltered_semi_join(all_lines, keys, ["line_key"])
        ) as affected:
            recomputed = _recompute_sales(
                affected,
                prefiltered_semi_join(orders.read(), affected, ["order_id"]),
                tables,
            )
            observation = Observation()
            observed = recomputed.observe(
                observation, count_if(col("state") == WAITING).alias("waiting")
            )
            sales.upsert(observed, ["line_key"], **options)
            log.info(
                "batch %d: %d of its lines wait for their order",
                batch_id,
                observation.get["waiting"],
            )

    stream = order_versions(order_updates).select(struct("*").alias("order"))
    stream = stream.unionByName(
        _build_line_versions(line_updates).select(struct("*").alias("line")),
        allowMissingColumns=True,
    )
    return start(
        stream.writeStream.foreachBatch(process_batch), warehouse, SALES_LINES, trigger
    )


def read_streamed_sales(warehouse: Warehouse) -> DataFrame:
    """Read the current sales fact rows written by the streaming query."""
    return warehouse.read(
        SALES_LINES, StructType.fromDDL(FACT_SALES).names, col("state") == SOLD
    )


def read_lines_awaiting_orders(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(SALES_LINES, ORDER_LINES.columns, col("shelf") == WAITING)


def _build_line_versions(raw: DataFrame) -> DataFrame:
    """Cast raw order lines and add the upsert key and version.

    Lines with a null ``line_id`` share one key per order and have a null version, so they never overwrite rows.
    """
    lines = raw.select(*map(ORDER_LINES.typed, ORDER_LINES.columns), "feed_date")
    keyed = lines.withColumns(
        {
            "line_key": _line_key(),
            "feed_date": when(isnotnull("line_id"), lines.feed_date),
        }
    )
    return drop_null_keys(keyed, ["line_key"])


def _line_key() -> Column:
    return coalesce(col("line_id").cast("string"), concat(lit("order "), "order_id"))


def _recompute_sales(lines: DataFrame, orders: DataFrame, tables: Tables) -> DataFrame:
    remapped_orders = remap_order_customers(
        orders, tables["identity_crosswalk"]
    ).withColumn("has_order", lit(True))
    prices = tables["clean_products"].select(
        *PRICE_COLUMNS, lit(True).alias("has_product")
    )
    sales = with_line_measures(lines.join(prices, "product_id", "left")).join(
        remapped_orders, "order_id", "left"
    )
    state = (
        when(isnull("has_order"), WAITING)
        .when(isnull("has_product"), UNKNOWN_PRODUCT)
        .otherwise(SOLD)
    )
    # Recompute the key here to avoid carrying a string column through the joins.
    return sales.select(
        *StructType.fromDDL(FACT_SALES).names,
        state.alias("state"),
        _line_key().alias("line_key"),
    )
