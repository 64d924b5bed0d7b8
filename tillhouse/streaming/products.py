"""Change data capture from a stream of daily catalogue exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set
from pyspark.sql.streaming import StreamingQuery

from tillhouse.plans.snapshots import OPEN_VERSIONS, PRODUCT_SNAPSHOT
from tillhouse.sources.committed import by_day
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runtime import AVAILABLE_NOW, Trigger, start

PRODUCT_CHANGES = "product_changes"

_TRACKED_COLUMNS = {"price": "unit_price", "cost": "unit_cost", "status": "status"}


def product_changes(versions: DataFrame) -> DataFrame:
    """Join each product version to its predecessor and return the old and new values of the tracked columns."""
    join_condition = [
        col("old.product_id") == col("new.product_id"),
        col("old.valid_to") == col("new.valid_from"),
    ]
    value_columns = [
        col(f"{side}.{column}").alias(f"{side}_{name}")
        for name, column in _TRACKED_COLUMNS.items()
        for side in ("old", "new")
    ]
    version_pairs = versions.alias("old").join(versions.alias("new"), join_condition)
    return version_pairs.select(
        "new.product_id", col("new.valid_from").alias("change_date"), *value_columns
    )


def publish_product_changes(
    exports: DataFrame, warehouse: Warehouse, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Record incoming exports in the product history and append the changes to ``product_changes``.

    Exports must arrive complete and in date order, any number per batch. The query fails on an export whose
    date the history already covers. Changes are derived from the history, so batch retries are idempotent.
    """
    changes_table = warehouse.committed(
        PRODUCT_CHANGES, by_day("changed_on", "change_date")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        days = sorted(batch_df.agg(collect_set("feed_date")).first()[0])
        if not days:
            changes_table.replace_partitions(
                product_changes(PRODUCT_SNAPSHOT.rebuild(batch_df))
            )
            return
        history = PRODUCT_SNAPSHOT.table(warehouse)
        if history.has_day(days[0]) and not history.has_batch(batch_id):
            raise ValueError(
                f"rows of the export of {days[0]} arrived after that day had been recorded"
            )
        PRODUCT_SNAPSHOT.record(warehouse, batch_df, days[-1], batch_id)
        candidate_versions = PRODUCT_SNAPSHOT.table(warehouse).read_partitions(
            [*OPEN_VERSIONS, *map(str, days)]
        )
        changes_table.replace_partitions(product_changes(candidate_versions))

    return start(
        exports.writeStream.foreachBatch(process_batch),
        warehouse,
        PRODUCT_CHANGES,
        trigger,
    )
