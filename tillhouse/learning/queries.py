"""Queries that train and apply models on the data in a feed folder."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.catalog import open_tables
from tillhouse.learning.categories import predict_categories
from tillhouse.learning.lapse import lapse_risk
from tillhouse.learning.rfm import rfm_clusters


def customer_rfm_clusters(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and revenue.

    The result includes each customer's feature coordinates and cluster centroid.
    """
    return rfm_clusters(open_tables(spark, feed_dir)["customer_features"])


def customer_lapse_risk(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each customer's lapse probability as of a year before the latest sale, with the actual outcome."""
    return lapse_risk(open_tables(spark, feed_dir)["fact_sales"])


def predict_product_category(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Predict each product's category from its name, and return it alongside the known category."""
    return predict_categories(open_tables(spark, feed_dir)["clean_products"])
