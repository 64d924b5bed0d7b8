"""Table definitions for the retail Data Vault: three hubs, three links and four satellites."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, trim

from tillhouse.cleaning.tables import clean_products
from tillhouse.functions.dates import format_utc_timestamp
from tillhouse.functions.text import full_name
from tillhouse.operators.joins import drop_null_keys
from tillhouse.sources.feeds import CUSTOMERS
from tillhouse.star.facts import price_lines
from tillhouse.vault.builders import hub, link, build_satellite, add_load_metadata

FEED_SOURCE = "csv_feeds"
CROSSWALK_SOURCE = "identity_crosswalk"


def hub_customer(raw_customers: DataFrame, load_time: datetime) -> DataFrame:
    """Build the customer hub from all source customer IDs, including those merged during cleaning."""
    customers = drop_null_keys(raw_customers, ["customer_id"])
    return add_load_metadata(
        hub(customers, "hub_customer_hk", CUSTOMERS.typed("customer_id")),
        load_time,
        FEED_SOURCE,
    )


def hub_order(orders: DataFrame, load_time: datetime) -> DataFrame:
    return add_load_metadata(
        hub(orders, "hub_order_hk", col("order_id")), load_time, FEED_SOURCE
    )


def hub_product(products: DataFrame, load_time: datetime) -> DataFrame:
    return add_load_metadata(
        hub(products, "hub_product_hk", col("product_id")), load_time, FEED_SOURCE
    )


def link_sale(
    lines: DataFrame, orders: DataFrame, load_time: datetime, distinct: bool = False
) -> DataFrame:
    """Link each order line to its product, its order and the order's source customer ID."""
    sales = lines.join(orders.select("order_id", "customer_id"), "order_id")
    hubs = {
        "hub_customer_hk": "customer_id",
        "hub_product_hk": "product_id",
        "hub_order_hk": "order_id",
    }
    return add_load_metadata(
        link(sales, "link_sale_hk", ["line_id"], hubs, distinct), load_time, FEED_SOURCE
    )


def link_payment(payments: DataFrame, load_time: datetime) -> DataFrame:
    payment_links = link(
        payments, "link_payment_hk", ["payment_id"], {"hub_order_hk": "order_id"}
    )
    return add_load_metadata(payment_links, load_time, FEED_SOURCE)


def link_same_as(crosswalk: DataFrame, load_time: datetime) -> DataFrame:
    """Link each merged customer ID to its survivor ID. Both stay in the hub, so the match can be revisited."""
    merged = crosswalk.where(col("customer_id") != col("survivor_id"))
    hubs = {"hub_customer_hk": "customer_id", "hub_survivor_hk": "survivor_id"}
    return add_load_metadata(
        link(merged, "link_same_as_hk", ["customer_id", "survivor_id"], hubs),
        load_time,
        CROSSWALK_SOURCE,
    )


def build_customer_satellite(raw_customers: DataFrame) -> DataFrame:
    """Build customer satellite rows without load metadata. Names and locations are trimmed but not standardized."""
    customers = drop_null_keys(raw_customers, ["customer_id"]).select(
        CUSTOMERS.typed("customer_id"),
        trim(full_name("first_name", "last_name")).alias("full_name"),
        trim("country").alias("country"),
        trim("city").alias("city"),
        CUSTOMERS.typed("signup_date").alias("signup_time"),
    )
    text_columns = ["full_name", "country", "city"]
    hash_columns = [*text_columns, format_utc_timestamp("signup_time")]
    return build_satellite(
        customers,
        "hub_customer_hk",
        "customer_id",
        [*text_columns, "signup_time"],
        hash_columns,
    )


def sat_customer(raw_customers: DataFrame, load_time: datetime) -> DataFrame:
    return add_load_metadata(
        build_customer_satellite(raw_customers), load_time, FEED_SOURCE
    )


def sat_product(raw_products: DataFrame, load_time: datetime) -> DataFrame:
    products = clean_products(drop_null_keys(raw_products, ["product_id"]))
    attributes = ["product_name", "category", "unit_price", "unit_cost", "status"]
    return add_load_metadata(
        build_satellite(products, "hub_product_hk", "product_id", attributes),
        load_time,
        FEED_SOURCE,
    )


def sat_sale(
    lines: DataFrame, products: DataFrame, load_time: datetime, distinct: bool = False
) -> DataFrame:
    """Build the satellite of line measures, including orphaned lines. The hash diff covers the measures' inputs."""
    attributes = ["quantity", "line_amount", "line_margin"]
    hash_columns = ["quantity", "unit_price", "unit_cost"]
    sales = build_satellite(
        price_lines(lines, products),
        "link_sale_hk",
        "line_id",
        attributes,
        hash_columns,
        distinct,
    )
    return add_load_metadata(sales, load_time, FEED_SOURCE)


def sat_payment(payments: DataFrame, load_time: datetime) -> DataFrame:
    attributes = [
        "amount",
        "payment_method",
        "payment_status",
        "is_success",
        "is_first_success",
        "is_duplicate",
    ]
    return add_load_metadata(
        build_satellite(payments, "link_payment_hk", "payment_id", attributes),
        load_time,
        FEED_SOURCE,
    )
