"""Duplicate key detection and deduplication. Sort order is ascending with nulls first."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from tillhouse.functions import ColumnOrName

_FINAL_STAGE_PARTITION = -1


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[ColumnOrName], count_name: str = "row_count"
) -> DataFrame:
    """Return the keys that occur more than once, with their row counts."""
    return (
        df.groupBy(*keys).agg(count("*").alias(count_name)).where(col(count_name) > 1)
    )


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key, sorted by ``order_by`` with the remaining columns as tie-breakers.

    Uses an aggregation instead of a window, so each task shuffles only one candidate row per key.
    """
    tie_breakers = [
        name for name in df.columns if name not in keys and name not in order_by
    ]
    first_per_key = df.groupBy(*keys).agg(
        F.min(struct(*order_by, *tie_breakers)).alias("_survivor")
    )
    return first_per_key.select(*keys, "_survivor.*").select(*df.columns)


def flag_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], flag_name: str
) -> DataFrame:
    """Keep all rows and flag the first per key by ``order_by``. Only one is flagged, even among exact duplicates.

    Rows are ranked within each input partition, then the first rows of all partitions are ranked together.
    This bounds the first window by the input partition size and the second by the number of partitions.
    """
    partition_id = col("_heat")
    is_first = (
        row_number().over(Window.partitionBy(*keys, partition_id).orderBy(*order_by))
        == 1
    )
    return (
        df.withColumn("_heat", spark_partition_id())
        .withColumn(
            "_heat", when(is_first, _FINAL_STAGE_PARTITION).otherwise(partition_id)
        )
        .withColumn(flag_name, is_first & (partition_id == _FINAL_STAGE_PARTITION))
        .drop("_heat")
    )
