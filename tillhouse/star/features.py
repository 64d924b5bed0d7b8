"""Customer and product features aggregated from valid sales and used for segmentation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, datediff, lit, when

from tillhouse.functions.numbers import percent_to_one_decimal
from tillhouse.operators.joins import zero_fill
from tillhouse.sources.scratch import stage_and_measure
from tillhouse.star.facts import valid_sales

# The sales fact columns required to compute the features.
SALES_COLUMNS = "order_id customer_id product_id order_day status quantity line_amount line_margin".split()


def customer_features(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute order count, revenue, days inactive and tenure for each customer with a valid sale.

    Day counts are relative to the latest valid order date rather than today, so reruns are deterministic.
    That date is collected while staging the totals to avoid a second scan of the sales.
    """
    totals = (
        valid_sales(sales)
        .groupBy("customer_id")
        .agg(
            count_distinct("order_id").alias("order_count"),
            F.sum("line_amount").alias("revenue"),
            F.max("order_day").alias("last_order_day"),
        )
    )
    totals, latest_day = stage_and_measure(totals, F.max("last_order_day"))
    reference_date = lit(latest_day).cast("date")
    return (
        customers.select("customer_id", "full_name", "country", "signup_date")
        .join(totals, "customer_id")
        .withColumn(
            "days_inactive", datediff(reference_date, "last_order_day").cast("bigint")
        )
        .withColumn(
            "tenure_days", datediff(reference_date, "signup_date").cast("bigint")
        )
    )


def product_features(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute volume, revenue and margin per product, with zeros for products that have no valid sales."""
    totals = (
        valid_sales(sales)
        .groupBy("product_id")
        .agg(
            F.sum("quantity").alias("quantity_sold"),
            count_distinct("order_id").alias("order_count"),
            F.sum("line_amount").alias("revenue"),
            F.sum("line_margin").alias("margin"),
        )
    )
    revenue = col("revenue")
    margin_pct = when(
        revenue > 0, percent_to_one_decimal(col("margin"), revenue)
    ).otherwise(0.0)
    product_attributes = products.select(
        "product_id", "product_name", "category", "status"
    )
    return zero_fill(product_attributes, totals, "product_id").withColumn(
        "margin_pct", margin_pct
    )
