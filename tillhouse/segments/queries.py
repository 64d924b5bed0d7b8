"""Segmentation queries for the customers and products in a feed folder."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.catalog import open_tables
from tillhouse.segments.changes import catch_up_segments
from tillhouse.segments.rules import CUSTOMER_RULES, PRODUCT_RULES, RuleSet, classify
from tillhouse.sources.feeds import FeedFolder
from tillhouse.sources.warehouse import Warehouse


def classify_customers(
    spark: SparkSession, feed_dir: str, rules: RuleSet = CUSTOMER_RULES
) -> DataFrame:
    """Return the segment label and classification features for each customer with purchases."""
    labelled_df = classify(open_tables(spark, feed_dir)["customer_features"], rules)
    return labelled_df.select(
        "customer_id", "revenue", "order_count", "days_inactive", "tenure_days", "label"
    )


def classify_products(
    spark: SparkSession, feed_dir: str, rules: RuleSet = PRODUCT_RULES
) -> DataFrame:
    """Return the segment label and classification features for each product."""
    labelled_df = classify(open_tables(spark, feed_dir)["product_features"], rules)
    return labelled_df.select("product_id", "revenue", "margin_pct", "label")


def track_segment_changes(
    spark: SparkSession, feed_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reclassify all entities for each delivery and return the label changes by feed date."""
    return catch_up_segments(FeedFolder(spark, feed_dir), Warehouse(spark, output_dir))
