"""Order and product lookups for stream-static joins, kept up to date without re-cleaning them in every batch."""

from __future__ import annotations

from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillhouse.cleaning.tables import clean_orders, clean_products
from tillhouse.operators.joins import drop_null_keys, unmatched_rows
from tillhouse.plans.recent import REFILE_AFTER_DAYS
from tillhouse.session import shuffle_partitions
from tillhouse.sources.feeds import ORDERS, PRODUCTS, FeedFolder
from tillhouse.sources.files import Journal
from tillhouse.sources.scratch import release, stage
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star.facts import PRICE_COLUMNS

_ORDER_SCHEMA = (
    "order_id bigint, order_day date, status string, channel string, has_order boolean"
)


class OrderLookup:
    """A narrow snapshot of cleaned orders, bucketed and sorted by id so that joins shuffle only the other side.

    Newer deliveries are merged on read, and the snapshot is rebuilt once it is ``REFILE_AFTER_DAYS`` feed days behind.
    """

    def __init__(self, warehouse: Warehouse, job_name: str):
        self._spark = warehouse.spark
        self._path = warehouse.state_path(f"{job_name}_orders")
        self._journal = Journal(self._spark, f"{self._path}/_commits")
        self._record = self._journal.last()
        self._buckets: DataFrame | None = None

    def join(self, df: DataFrame, feeds: FeedFolder, day: date | None) -> DataFrame:
        """Left join ``df`` to the orders as of ``day``. Unmatched rows have a null ``has_order``."""
        self._store_if_due(feeds, day)
        snapshot_day = self._record["day"] and date.fromisoformat(self._record["day"])
        if self._buckets is None:
            self._buckets = self._open()
        if snapshot_day == day:
            return df.join(self._buckets, "order_id", "left")
        changed_orders = _select_order_columns(feeds.changes(ORDERS, snapshot_day, day))
        joined_to_snapshot = unmatched_rows(df, changed_orders, ["order_id"]).join(
            self._buckets, "order_id", "left"
        )
        return joined_to_snapshot.unionByName(df.join(changed_orders, "order_id"))

    def _store_if_due(self, feeds: FeedFolder, day: date | None) -> None:
        if self._record:
            feed_days = feeds.feed_days(ORDERS) if day else []
            newer_days = [
                feed_day
                for feed_day in feed_days
                if feed_day.isoformat() > (self._record["day"] or "")
            ]
            if len(newer_days) < REFILE_AFTER_DAYS:
                return
        num_buckets = shuffle_partitions(self._spark)
        slot = 1 - self._record["slot"] if self._record else 0
        table = f"order_lookup_{uuid4().hex}"
        writer = (
            _select_order_columns(feeds.as_of(ORDERS, day))
            .repartition(num_buckets, "order_id")
            .write.bucketBy(num_buckets, "order_id")
        )
        writer.sortBy("order_id").saveAsTable(
            table, "parquet", "overwrite", path=f"{self._path}/{slot}"
        )
        self._spark.sql(f"DROP TABLE {table}")
        self._record, self._buckets = {
            "day": day and day.isoformat(),
            "buckets": num_buckets,
            "slot": slot,
        }, None
        self._journal.append(self._record)

    def _open(self) -> DataFrame:
        """Read the snapshot via a short-lived external table, as Spark only gets bucket metadata from its catalog."""
        table = f"order_lookup_{uuid4().hex}"
        self._spark.sql(
            f"CREATE TABLE {table} ({_ORDER_SCHEMA}) USING parquet LOCATION :path "
            f"CLUSTERED BY (order_id) SORTED BY (order_id) INTO {self._record['buckets']:d} BUCKETS",
            {"path": f"{self._path}/{self._record['slot']}"},
        )
        try:
            return self._spark.table(table)
        finally:
            self._spark.sql(f"DROP TABLE {table}")


class ProductLookup:
    """Prices from the latest catalogue export, cleaned and staged once per export."""

    def __init__(self):
        self._prices: dict[date | None, DataFrame] = {}

    def as_of(self, feeds: FeedFolder, day: date | None) -> DataFrame:
        if day not in self._prices:
            release(*self._prices.values())
            products = clean_products(feeds.as_of(PRODUCTS, day))
            self._prices = {day: stage(products.select(*PRICE_COLUMNS))}
        return self._prices[day]


def _select_order_columns(raw_orders: DataFrame) -> DataFrame:
    orders = drop_null_keys(clean_orders(raw_orders), ["order_id"])
    return orders.select(
        "order_id", "order_day", "status", "channel", lit(True).alias("has_order")
    )
