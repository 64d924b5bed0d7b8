"""Helpers that unpivot tables to one row per cell, so a single aggregation covers all of their columns.

Intermediate results identify a ``column`` by an index that is unique across tables; names are joined in last.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, col, count, posexplode

from tillhouse.operators.frames import create_literal_df, union_all

NAME_COLUMNS = ["table_name", "column_name"]


def column_offsets(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Return the global index of each table's first column."""
    return dict(
        zip(
            tables,
            accumulate((len(df.columns) for df in tables.values()), initial=0),
            strict=False,
        )
    )


def cells(
    tables: Mapping[str, DataFrame],
    row_context: Callable[[DataFrame], Column] | None = None,
) -> DataFrame:
    """Unpivot to ``column`` and ``value``, plus an optional ``row_context`` column. Column types must match."""
    return union_all(
        tables[name]
        .select(
            posexplode(array("*")).alias("column", "value"),
            *([row_context(tables[name])] if row_context else []),
        )
        .withColumn("column", col("column") + offset)
        for name, offset in column_offsets(tables).items()
    )


def value_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the ``frequency`` of each distinct value per column. This removes value skew for later steps."""
    return cells(tables).groupBy("column", "value").agg(count("*").alias("frequency"))


def with_column_stats(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Join ``stats``, which has one row per column and is therefore small enough to broadcast."""
    return df.join(broadcast(stats), "column")


def with_column_names(tables: Mapping[str, DataFrame], stats: DataFrame) -> DataFrame:
    """Replace the column index with ``table_name`` and ``column_name``."""
    return _column_name_lookup(tables, stats).join(stats, "column").drop("column")


def with_all_column_names(
    tables: Mapping[str, DataFrame], stats: DataFrame, count_columns: Sequence[str]
) -> DataFrame:
    """Like :func:`with_column_names`, but include columns without stats, filling their ``count_columns`` with 0."""
    return (
        _column_name_lookup(tables, stats)
        .join(stats, "column", "left")
        .drop("column")
        .fillna(0, list(count_columns))
    )


def _column_name_lookup(tables: Mapping[str, DataFrame], stats: DataFrame) -> DataFrame:
    names = [(table, column) for table, df in tables.items() for column in df.columns]
    indexed_names = [(index, *name) for index, name in enumerate(names)]
    return create_literal_df(
        stats.sparkSession,
        indexed_names,
        "column int, table_name string, column_name string",
    )
