"""Revenue reports that require more than a single metrics query."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide, when

from tillhouse.cleaning.tables import PAYMENT_FAILED
from tillhouse.functions.numbers import zero_if_null
from tillhouse.metrics.slicing import DIMENSIONS, query_metrics
from tillhouse.operators.frames import union_all
from tillhouse.operators.history import join_version_in_force
from tillhouse.operators.joins import drop_null_keys
from tillhouse.operators.ranking import with_rank
from tillhouse.segments.rules import label_counts
from tillhouse.sources.scratch import stage_aggregation
from tillhouse.star.facts import valid_sales


def revenue_ranking(tables: Mapping[str, DataFrame], attribute: str) -> DataFrame:
    """Rank the values of an attribute by governed revenue, sorted highest first."""
    revenue = query_metrics(tables, ["governed_revenue"], by=[attribute])
    ranked = with_rank(revenue, "governed_revenue", "revenue_rank", descending=True)
    return ranked.orderBy("revenue_rank", revenue.columns[0])


def segment_revenue(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the entity count and governed metrics per label. Revenue sums to the total within each entity type."""
    metrics = ["governed_revenue", "governed_margin", "governed_orders"]
    label_metrics = union_all(
        query_metrics(tables, metrics, by=[f"{name}.entity_type", f"{name}.label"])
        for name, dimension in DIMENSIONS.items()
        if dimension.entity_type
    )
    segments = label_counts(tables["entity_labels"]).join(
        stage_aggregation(label_metrics), ["entity_type", "label"], "left"
    )
    return segments.withColumn("governed_orders", zero_if_null("governed_orders"))


def payment_retry_impact(payments: DataFrame) -> DataFrame:
    """Measure how much duplicate charges would inflate the collected amount, by payment method and channel."""
    is_first_success = col("is_first_success") == 1
    is_duplicate = col("is_duplicate") == 1
    return (
        payments.groupBy("payment_method", "channel")
        .agg(
            count("*").alias("attempts"),
            count_if(col("payment_status") == PAYMENT_FAILED).alias("failed_attempts"),
            count_if(is_first_success).alias("first_successes"),
            count_if(is_duplicate).alias("duplicates"),
            zero_if_null(F.sum(when(is_first_success, col("amount")))).alias(
                "collected_amount"
            ),
            zero_if_null(F.sum(when(is_duplicate, col("amount")))).alias(
                "duplicate_amount"
            ),
        )
        .withColumn(
            "inflation_rate", try_divide("duplicate_amount", "collected_amount")
        )
    )


def restate_revenue(
    sales: DataFrame, product_history: DataFrame, customer_history: DataFrame
) -> DataFrame:
    """Compare valid sales revenue at historical and current prices, by order day and point-in-time country."""
    dated_sales = drop_null_keys(valid_sales(sales), ["order_day"])
    with_country = join_version_in_force(
        dated_sales, customer_history, "customer_id", "order_day", ["country"]
    )
    with_price = join_version_in_force(
        with_country, product_history, "product_id", "order_day", ["unit_price"]
    )
    return with_price.groupBy("order_day", "country").agg(
        count("*").alias("sale_rows"),
        F.sum(col("quantity") * col("unit_price")).alias("historic_revenue"),
        F.sum("line_amount").alias("current_revenue"),
    )
