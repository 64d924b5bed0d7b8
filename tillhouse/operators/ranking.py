"""Running totals, ranks and top-k over groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    lit,
    row_number,
    spark_partition_id,
)

from tillhouse.functions import ColumnOrName
from tillhouse.operators.joins import join_lookup
from tillhouse.session import shuffle_partitions
from tillhouse.sources.scratch import stage


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    value_columns: Sequence[str],
) -> DataFrame:
    """Add ``<column>_before`` (exclusive running sum) and ``<column>_total`` per group for each value column.

    ``order_by`` must be unique within a group, so aggregate ties first. Rows are range-partitioned evenly,
    and each partition's running sum is offset by the totals of the preceding partitions. The partitioned
    data is staged because Spark resamples the range boundaries on every evaluation.
    """
    local_window = (
        Window.partitionBy("_slice", *keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums = stage(
        df.repartitionByRange(*keys, *order_by)
        .withColumn("_slice", spark_partition_id())
        # Assign one task per range partition; hash partitioning would give some tasks several and others none.
        .repartitionById(shuffle_partitions(df.sparkSession), "_slice")
        .withColumns(
            {
                f"{name}_before": F.sum(name).over(local_window) - col(name)
                for name in value_columns
            }
        )
        .withColumn("_all", lit(0))
    )
    # This window holds only one row per range partition of a group.
    group_window = Window.partitionBy("_all", *keys)
    offsets = (
        local_sums.groupBy("_all", *keys, "_slice")
        .agg(*[F.sum(name).alias(name) for name in value_columns])
        .select(
            *keys,
            "_slice",
            *[
                (F.sum(name).over(group_window.orderBy("_slice")) - col(name)).alias(
                    f"_{name}_offset"
                )
                for name in value_columns
            ],
            *[
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in value_columns
            ],
        )
    )
    return join_lookup(
        local_sums, stage(offsets), [*keys, "_slice"], nulls_match=True
    ).select(
        *df.columns,
        *[
            (col(f"_{name}_offset") + col(f"{name}_before")).alias(f"{name}_before")
            for name in value_columns
        ],
        *[f"{name}_total" for name in value_columns],
    )


def with_rank(
    df: DataFrame,
    column: str,
    rank_name: str,
    *,
    keys: Sequence[str] = (),
    descending: bool = False,
    size_name: str | None = None,
) -> DataFrame:
    """Rank the rows of each group by ``column``. Ties share a rank and nulls sort as the lowest value.

    If ``size_name`` is set, also add the group's row count. Ties are pre-aggregated and passed to
    :func:`running_totals`, which avoids skew from large groups or frequent values.
    """
    df = stage(df)
    value_counts = df.groupBy(*keys, column).agg(count("*").alias("_ties"))
    cumulative_counts = running_totals(
        value_counts, keys, [desc(column) if descending else asc(column)], ["_ties"]
    )
    size_columns = [col("_ties_total").alias(size_name)] if size_name else []
    ranked = join_lookup(df, cumulative_counts, [*keys, column], nulls_match=True)
    return ranked.select(
        *df.columns, (col("_ties_before") + 1).alias(rank_name), *size_columns
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_name: str,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, numbered from 1.

    The limit is applied within each input partition first, which keeps the final window small.
    """
    local_rank = row_number().over(
        Window.partitionBy(*keys, "_partition").orderBy(*order_by)
    )
    return (
        df.withColumn("_partition", spark_partition_id())
        .withColumn(rank_name, local_rank)
        .where(col(rank_name) <= limit)
        .withColumn(
            rank_name,
            row_number()
            .over(Window.partitionBy(*keys).orderBy(*order_by))
            .cast("bigint"),
        )
        .where(col(rank_name) <= limit)
        .drop("_partition")
    )
