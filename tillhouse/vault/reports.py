"""Reports that depend only on Data Vault tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit, unhex

from tillhouse.functions.hashing import hash_key
from tillhouse.operators.joins import drop_null_keys, join_lookup
from tillhouse.star.dimensions import UNKNOWN_CUSTOMER_ID


def revenue_by_customer(
    link_sale: DataFrame,
    sat_sale: DataFrame,
    hub_customer: DataFrame,
    link_same_as: DataFrame,
) -> DataFrame:
    """Compute gross revenue and margin per customer, resolving one hop of same-as links at query time.

    Vault rows are deduplicated. Sales are aggregated to one row per order before the customer lookup.
    """
    # Lines with a null ID share one hash key and are excluded from the join. Repartition the rest by link hash key
    # so that deduplication and the join reuse a single shuffle.
    measures = (
        sat_sale.where(col("link_sale_hk") != hash_key(lit(None)))
        .select(
            *_hashes_to_binary("link_sale_hk", "hash_diff"),
            "line_amount",
            "line_margin",
        )
        .repartition("link_sale_hk")
        .distinct()
    )
    links = (
        drop_null_keys(link_sale, ["line_id"])
        .select(
            *_hashes_to_binary(
                "link_sale_hk", "hub_customer_hk", "hub_product_hk", "hub_order_hk"
            )
        )
        .repartition("link_sale_hk")
        .distinct()
    )
    order_totals = (
        links.join(measures, "link_sale_hk")
        .groupBy("hub_customer_hk", "hub_order_hk")
        .agg(F.sum("line_amount").alias("amount"), F.sum("line_margin").alias("margin"))
    )
    survivors = link_same_as.groupBy("hub_customer_hk").agg(
        F.min("survivor_id").alias("survivor_id")
    )
    customer_lookup = hub_customer.join(survivors, "hub_customer_hk", "left").select(
        *_hashes_to_binary("hub_customer_hk"), "business_key", "survivor_id"
    )
    return (
        join_lookup(order_totals, customer_lookup, ["hub_customer_hk"], "left")
        .groupBy(
            coalesce("survivor_id", "business_key", lit(UNKNOWN_CUSTOMER_ID)).alias(
                "customer_id"
            )
        )
        .agg(
            count_distinct("business_key").alias("source_ids"),
            count_distinct("hub_order_hk").alias("order_count"),
            F.sum("amount").alias("gross_revenue"),
            F.sum("margin").alias("gross_margin"),
        )
    )


def _hashes_to_binary(*hash_columns: str) -> list[Column]:
    """Convert hex hashes to binary to halve their size, as they make up most of the shuffle data."""
    return [unhex(name).alias(name) for name in hash_columns]
