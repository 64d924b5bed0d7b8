"""Daily incremental upserts into the fact tables."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial
from operator import call

from pyspark.sql import DataFrame

from tillhouse.catalog import Tables
from tillhouse.operators.incremental import latest_time, within_lookback
from tillhouse.operators.joins import drop_null_keys
from tillhouse.plans.recent import FiledFeeds
from tillhouse.session import BULK_SETTINGS, default_settings, run_concurrently
from tillhouse.sources.committed import NULL_PARTITION, CommittedTable, by_month
from tillhouse.sources.feeds import (
    CUSTOMERS,
    ORDER_LINES,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    Feed,
    FeedFolder,
)
from tillhouse.sources.warehouse import Warehouse

LOOKBACK = timedelta(days=3)
MERGE_AFTER_DAYS = 7
BY_ORDER_MONTH = by_month("order_month", "order_day")


@dataclass(frozen=True)
class Fact:
    """A fact table's unique ``key``, the cleaned table defining its ``grain``, and its feeds (the grain's feed last)."""

    name: str
    key: str
    grain: str
    feeds: tuple[Feed, ...]


SALES = Fact(
    "fact_sales",
    "line_id",
    "clean_order_lines",
    (CUSTOMERS, PRODUCTS, ORDERS, ORDER_LINES),
)
PAYMENT_ATTEMPTS = Fact(
    "fact_payments", "payment_id", "clean_payments", (CUSTOMERS, ORDERS, PAYMENTS)
)
FACTS = {fact.name: fact for fact in (SALES, PAYMENT_ATTEMPTS)}


def load_fact(
    fact: Fact,
    tables: Tables,
    warehouse: Warehouse,
    *,
    full_refresh: bool = False,
    lookback: timedelta = LOOKBACK,
    merge_after: int = MERGE_AFTER_DAYS,
) -> None:
    """Load a fact table up to ``tables.day``. Rerunning an already loaded day is a no-op.

    The first run, or a ``full_refresh``, builds the whole table. Later runs upsert only rows for orders
    placed within ``lookback`` of the latest stored order, so changes to older orders require a full refresh.
    A daily load reads the new feed data and the monthly partitions within the lookback, and writes only the
    upserted rows. Affected partitions are compacted every ``merge_after`` days.
    A schema mismatch with the stored table fails the run before the table is modified.
    """
    table = warehouse.committed(fact.name, BY_ORDER_MONTH)
    feed_store = FiledFeeds(warehouse, fact.feeds[-1])

    def run_full_load() -> None:
        table.replace(tables.derive(fact.name), day=tables.day)

    if full_refresh:
        feed_store.discard()
        run_full_load()
    elif not table.exists:
        run_concurrently(
            warehouse.spark,
            call,
            [run_full_load, partial(feed_store.file, tables.feeds, tables.day)],
        )
    elif not table.has_day(tables.day):
        watermark = _latest_order_time(table)
        first_month = (watermark - lookback).isoformat()[:7] if watermark else ""
        is_recent = within_lookback(watermark, "order_time", lookback)
        with feed_store.recent(tables.feeds, tables.day, first_month, is_recent) as (
            orders,
            raw_details,
        ):
            # Retry flags are computed per order, so rows from other orders do not need cleaning.
            clean_details = tables.derive(
                fact.grain, **{feed_store.details.raw_table: raw_details}
            )
            updates = tables.derive(
                fact.name, clean_orders=orders, **{fact.grain: clean_details}
            )
            table.upsert(
                drop_null_keys(updates, [fact.key]),
                [fact.key],
                day=tables.day,
                merge_after=merge_after,
            )


def catch_up_fact(
    fact: Fact, feeds: FeedFolder, warehouse: Warehouse, **options
) -> DataFrame:
    """Load the initial export and every feed day not yet loaded, then return the fact table."""
    with default_settings(warehouse.spark, BULK_SETTINGS):
        for day in [None, *feeds.feed_days(*fact.feeds)]:
            load_fact(fact, Tables(feeds, day), warehouse, **options)
    return warehouse.read(fact.name)


def _latest_order_time(table: CommittedTable) -> datetime | None:
    """Return the latest order time, falling back to older partitions if corrections have emptied the newest."""
    months = [month for month in reversed(table.partitions) if month != NULL_PARTITION]
    return next(
        filter(
            None,
            (
                latest_time(table.read_from(month), "order_time")
                for month in [*months, ""]
            ),
        ),
        None,
    )
