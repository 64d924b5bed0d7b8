"""Entry points that run each job end to end on a feed directory.

Without an ``output_dir``, a job writes to a temporary warehouse. Otherwise it overwrites or resumes from
the existing output.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.catalog import VAULT, open_tables
from tillhouse.plans.loads import PAYMENT_ATTEMPTS, SALES, catch_up_fact
from tillhouse.sources.feeds import FeedFolder
from tillhouse.sources.warehouse import Warehouse


def load_sales_incremental(
    spark: SparkSession, feed_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a full load followed by one upsert per feed day, and return the sales fact table."""
    return catch_up_fact(
        SALES, FeedFolder(spark, feed_dir), Warehouse(spark, output_dir)
    )


def load_payments_incremental(
    spark: SparkSession, feed_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a full load followed by one upsert per feed day, and return the payments fact table."""
    return catch_up_fact(
        PAYMENT_ATTEMPTS, FeedFolder(spark, feed_dir), Warehouse(spark, output_dir)
    )
