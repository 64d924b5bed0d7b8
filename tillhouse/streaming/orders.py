"""Streaming upserts of order updates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tillhouse.cleaning.tables import clean_orders
from tillhouse.operators.joins import drop_null_keys
from tillhouse.plans.loads import BY_ORDER_MONTH
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star.facts import ORDER_COLUMNS
from tillhouse.streaming.runtime import AVAILABLE_NOW, Trigger, start, upsert_into

CURRENT_ORDERS = "current_orders"


def maintain_orders(
    updates: DataFrame,
    first_export: DataFrame,
    warehouse: Warehouse,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Upsert the latest version of each order into ``current_orders``, even if updates arrive out of order."""
    table = warehouse.committed(CURRENT_ORDERS, BY_ORDER_MONTH)
    if not table.exists:
        table.replace(
            order_versions(first_export.withColumn("feed_date", lit(None).cast("date")))
        )
    upsert = upsert_into(table, "order_id", version="feed_date")
    return start(
        order_versions(updates).writeStream.foreachBatch(upsert),
        warehouse,
        CURRENT_ORDERS,
        trigger,
    )


def order_versions(raw: DataFrame) -> DataFrame:
    """Clean raw orders, keeping ``feed_date`` and dropping rows with a null ``order_id``."""
    return drop_null_keys(clean_orders(raw, keep=["feed_date"]), ["order_id"]).select(
        *ORDER_COLUMNS, "feed_date"
    )
