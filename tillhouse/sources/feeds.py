"""Schemas, daily deliveries and point-in-time snapshots of the five raw feeds."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, collect_set, isnotnull, isnull, lit
from pyspark.sql.types import DateType, StringType, StructField, StructType

from tillhouse.functions.parsing import PARSERS
from tillhouse.functions.text import is_missing
from tillhouse.operators.frames import create_literal_df, union_all
from tillhouse.operators.incremental import keep_latest_version
from tillhouse.operators.joins import join_lookup, split_by_possible_match
from tillhouse.session import enable_skew_splitting
from tillhouse.sources.files import exists


@dataclass(frozen=True, eq=False)
class Feed:
    """A raw feed of string columns. ``column_types`` gives each column's logical type; the first column is the id.

    After the initial export, a feed is delivered daily to ``delivery_table``, either as a full snapshot or as
    the rows for changed ids. Expressions are cached, since building each one takes many JVM calls.
    """

    name: str
    column_types: Mapping[str, str]
    delivery_table: str
    delivered_in_full: bool

    @property
    def raw_table(self) -> str:
        return f"raw_{self.name}"

    @property
    def columns(self) -> list[str]:
        return list(self.column_types)

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, StringType()) for name in self.column_types]
        )

    @property
    def delivery_schema(self) -> StructType:
        return self.schema.add("feed_date", DateType())

    def columns_of(self, *types: str) -> list[str]:
        return [
            name
            for name, column_type in self.column_types.items()
            if column_type in types
        ]

    @cache
    def typed(self, column: str) -> Column:
        """Parse a raw integer, price or time column as its declared type, keeping the column name."""
        return PARSERS[self.column_types[column]](column).alias(column)

    @cache
    def missing_flags(self) -> tuple[Column, ...]:
        """Return an ``is_missing_<column>`` flag for each raw column."""
        return tuple(
            is_missing(name).alias(f"is_missing_{name}") for name in self.column_types
        )


CUSTOMERS = Feed(
    "customers",
    {
        "customer_id": "integer",
        "email": "text",
        "first_name": "text",
        "last_name": "text",
        "city": "text",
        "country": "text",
        "signup_date": "time",
        "phone": "text",
    },
    delivery_table="customer_exports",
    delivered_in_full=True,
)
PRODUCTS = Feed(
    "products",
    {
        "product_id": "integer",
        "product_name": "text",
        "category": "text",
        "unit_price": "price",
        "unit_cost": "price",
        "status": "text",
    },
    delivery_table="product_exports",
    delivered_in_full=True,
)
ORDERS = Feed(
    "orders",
    {
        "order_id": "integer",
        "customer_id": "integer",
        "order_time": "time",
        "status": "text",
        "channel": "text",
    },
    delivery_table="order_updates",
    delivered_in_full=False,
)
ORDER_LINES = Feed(
    "order_lines",
    {
        "line_id": "integer",
        "order_id": "integer",
        "product_id": "integer",
        "quantity": "integer",
    },
    delivery_table="line_updates",
    delivered_in_full=False,
)
PAYMENTS = Feed(
    "payments",
    {
        "payment_id": "integer",
        "order_id": "integer",
        "amount": "integer",
        "payment_method": "text",
        "payment_status": "text",
    },
    delivery_table="payment_updates",
    delivered_in_full=False,
)
FEEDS = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_LINES, PAYMENTS)


class FeedFolder:
    """A folder with one Parquet table per initial export (``raw_orders.parquet``) and per delivery table.

    The CSV ingest output is also a feed folder, with each initial export named after its source file
    (``orders``). A missing delivery table means the feed has had no deliveries since the initial export.
    """

    def __init__(self, spark: SparkSession, path: str):
        if not exists(spark, path):
            raise FileNotFoundError(f"there is no feed folder at {path}")
        self.spark = enable_skew_splitting(spark)
        self.path = path
        self._days: dict[str, list[date]] = {}

    def read(self, table: str, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path}/{table}.parquet")

    def first_export(self, feed: Feed) -> DataFrame:
        ingest_path = f"{self.path}/{feed.name}"
        if not self._has(feed.raw_table) and exists(self.spark, ingest_path):
            return self.spark.read.schema(feed.schema).parquet(ingest_path)
        return self.read(feed.raw_table, feed.schema)

    def deliveries(self, feed: Feed) -> DataFrame:
        if not self._has(feed.delivery_table):
            return create_literal_df(self.spark, [], feed.delivery_schema.toDDL())
        return self.read(feed.delivery_table, feed.delivery_schema)

    def delivery(self, feed: Feed, day: date) -> DataFrame:
        return self.deliveries(feed).where(col("feed_date") == day)

    def feed_days(self, *feeds: Feed) -> list[date]:
        """Return the sorted, distinct delivery dates of the given feeds (all five by default)."""
        feeds = feeds or FEEDS
        if uncached := [feed for feed in feeds if feed.name not in self._days]:
            date_dfs = [
                self.deliveries(feed).select(lit(feed.name).alias("feed"), "feed_date")
                for feed in uncached
            ]
            date_rows = union_all(date_dfs).distinct().collect()
            self._days.update(
                {
                    feed.name: [day for name, day in date_rows if name == feed.name]
                    for feed in uncached
                }
            )
        return sorted({day for feed in feeds for day in self._days[feed.name]})

    def last_day(self, *feeds: Feed) -> date | None:
        return max(self.feed_days(*feeds), default=None)

    def as_of(self, feed: Feed, day: date | None) -> DataFrame:
        """Return a snapshot of the feed as of ``day`` (inclusive), or the initial export if ``day`` is None.

        A full delivery replaces the feed. An incremental delivery replaces all rows for the ids it contains;
        rows with an unparseable id replace nothing. Ids that were never updated need no shuffle.
        """
        if day is None:
            return self.first_export(feed)
        if feed.delivered_in_full:
            deliveries = [
                feed_date for feed_date in self.feed_days(feed) if feed_date <= day
            ]
            return (
                self.delivery(feed, deliveries[-1]).drop("feed_date")
                if deliveries
                else self.first_export(feed)
            )
        row_id = feed.typed(feed.columns[0])
        deliveries = (
            self.deliveries(feed)
            .where(col("feed_date") <= day)
            .withColumn("_id", row_id)
        )
        candidate_df, unchanged_df = split_by_possible_match(
            self.first_export(feed).withColumn("_id", row_id), deliveries, ["_id"]
        )
        versions_df = deliveries.unionByName(candidate_df, allowMissingColumns=True)
        latest_df = keep_latest_version(
            versions_df, ["_id"], "feed_date", among=deliveries
        )
        return latest_df.drop("feed_date").unionByName(unchanged_df).drop("_id")

    def changes(self, feed: Feed, since: date | None, day: date) -> DataFrame:
        """Return an incremental feed's latest rows as of ``day`` for the ids delivered after ``since``."""
        deliveries_df = self.deliveries(feed).where(col("feed_date") <= day)
        if since:
            deliveries_df = deliveries_df.where(col("feed_date") > since)
        keyed_df = deliveries_df.withColumn("_id", feed.typed(feed.columns[0]))
        return keep_latest_version(keyed_df, ["_id"], "feed_date").drop(
            "_id", "feed_date"
        )

    def with_lifetimes(self, feed: Feed) -> DataFrame:
        """Return the feed's full history, with each row valid from ``feed_date`` until ``replaced_on``.

        ``feed_date`` is null for the initial export, and ``replaced_on`` is null for current rows.
        """
        df = self._all_rows(feed)
        if feed.delivered_in_full:
            df = df.withColumn("_days", lit(self.feed_days(feed)).cast("array<date>"))
        else:
            dates_df = (
                df.where(isnotnull("feed_date"))
                .groupBy("_id")
                .agg(collect_set("feed_date").alias("_days"))
            )
            df = join_lookup(df, dates_df, ["_id"], "left")
        next_feed_date = array_min(
            F.filter(
                "_days", lambda day: isnull("feed_date") | (day > col("feed_date"))
            )
        )
        return df.withColumn("replaced_on", next_feed_date).drop("_id", "_days")

    def _has(self, table: str) -> bool:
        return exists(self.spark, f"{self.path}/{table}.parquet")

    def _all_rows(self, feed: Feed) -> DataFrame:
        df = self.deliveries(feed).unionByName(
            self.first_export(feed), allowMissingColumns=True
        )
        return df.withColumn("_id", feed.typed(feed.columns[0]))
