"""Change tracking for customer and product segments between feed deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillhouse.catalog import FEATURES, Tables
from tillhouse.plans.loads import SALES
from tillhouse.session import BULK_SETTINGS, default_settings
from tillhouse.sources.committed import by_day
from tillhouse.sources.feeds import FeedFolder
from tillhouse.sources.scratch import staged
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star.facts import valid_sales
from tillhouse.star.features import SALES_COLUMNS

SEGMENT_LABELS = "segment_labels"
SEGMENT_CHANGES = "segment_changes"

_ENTITY_KEY_COLUMNS = ["entity_type", "entity_id"]


def update_segment_labels(tables: Tables, warehouse: Warehouse) -> None:
    """Recompute all segment labels as of ``tables.day`` and record label changes in ``segment_changes``.

    The first run records no changes, and an already processed day is a no-op. Labels are committed last, so a retry
    after a failure compares against the same labels and overwrites that day's changes. A new price or latest
    order date can affect any entity's features, so every run recomputes from the full feeds.
    """
    labels_table = warehouse.committed(SEGMENT_LABELS)
    if labels_table.has_day(tables.day):
        return
    with (
        default_settings(warehouse.spark, BULK_SETTINGS),
        staged(valid_sales(tables[SALES.name]).select(*SALES_COLUMNS)) as sales,
        staged(_derive_labels(sales, tables)) as labels,
    ):
        previous_labels = (
            labels_table.read() if labels_table.exists else labels
        ).withColumnRenamed("label", "old_label")
        changes = (
            previous_labels.join(
                labels.withColumnRenamed("label", "new_label"),
                _ENTITY_KEY_COLUMNS,
                "full",
            )
            .where(~col("old_label").eqNullSafe(col("new_label")))
            .select(
                lit(tables.day).cast("date").alias("feed_date"),
                *_ENTITY_KEY_COLUMNS,
                "old_label",
                "new_label",
            )
        )
        warehouse.committed(
            SEGMENT_CHANGES, by_day("changed_on", "feed_date")
        ).replace_partitions(changes, tables.day)
        labels_table.replace(labels, tables.day)


def catch_up_segments(feeds: FeedFolder, warehouse: Warehouse) -> DataFrame:
    """Update labels for the initial export and every unprocessed feed day, then return all recorded changes."""
    for day in [None, *feeds.feed_days(*SALES.feeds)]:
        update_segment_labels(Tables(feeds, day), warehouse)
    return warehouse[SEGMENT_CHANGES]


def _derive_labels(sales: DataFrame, tables: Tables) -> DataFrame:
    return tables.derive(
        "entity_labels",
        **{name: tables.derive(name, fact_sales=sales) for name in FEATURES},
    )
