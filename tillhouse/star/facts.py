"""The sales and payments fact tables.

Facts are not deduplicated: duplicate join keys fan out rows, which the data quality checks report. All joins
are shuffle joins, so adaptive query execution can split partitions skewed by a product, order or customer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillhouse.operators.joins import remap_foreign_key
from tillhouse.star.dimensions import UNKNOWN_CUSTOMER_ID

# Cancelled and returned orders are excluded from all governed metrics.
EXCLUDED_STATUSES = ("annulee", "retournee")

ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "order_time",
    "order_day",
    "status",
    "channel",
)
PRICE_COLUMNS = ("product_id", "unit_price", "unit_cost")


def is_valid_sale() -> Column:
    """Return the filter shared by all governed metrics. Sales with a null status are also excluded."""
    return ~col("status").isin(*EXCLUDED_STATUSES)


def valid_sales(sales: DataFrame) -> DataFrame:
    return sales.where(is_valid_sale())


def with_line_measures(lines: DataFrame) -> DataFrame:
    """Add amount, cost and margin columns to lines that already have ``unit_price`` and ``unit_cost``."""
    quantity = col("quantity")
    price = col("unit_price")
    cost = col("unit_cost")
    measures = {
        "line_amount": quantity * price,
        "line_cost": quantity * cost,
        "line_margin": quantity * (price - cost),
    }
    return lines.withColumns(measures)


def price_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute line measures from current catalogue prices and costs, dropping lines with no matching product."""
    return with_line_measures(lines.join(products.select(*PRICE_COLUMNS), "product_id"))


def fact_sales(
    lines: DataFrame, orders: DataFrame, products: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Build the sales fact with one row per order line, regardless of status.

    Orders are joined last so the result stays partitioned by ``order_id`` for distinct order counts.
    """
    return (
        price_lines(lines, products)
        .join(remap_order_customers(orders, crosswalk), "order_id")
        .select(
            "line_id",
            "order_id",
            "customer_id",
            "product_id",
            "order_day",
            "status",
            "channel",
            "quantity",
            "line_amount",
            "line_cost",
            "line_margin",
            "order_time",
        )
    )


def fact_payments(
    payments: DataFrame, orders: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Build the payments fact with one row per attempt on a known order, including failures and retries."""
    return payments.join(remap_order_customers(orders, crosswalk), "order_id").select(
        "payment_id",
        "order_id",
        "customer_id",
        "order_day",
        "channel",
        "payment_method",
        "payment_status",
        "is_success",
        "is_duplicate",
        "is_first_success",
        "amount",
        "order_time",
    )


def remap_order_customers(orders: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Map each order's ``customer_id`` to its survivor id, falling back to the unknown member."""
    return remap_foreign_key(
        orders.select(*ORDER_COLUMNS),
        crosswalk,
        "customer_id",
        "survivor_id",
        UNKNOWN_CUSTOMER_ID,
    )
