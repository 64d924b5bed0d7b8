"""Exact profiles of tables with only string columns, computed on the raw values."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    desc,
    isnotnull,
    lit,
    try_divide,
    when,
)

from tillhouse.functions.numbers import zero_if_null
from tillhouse.functions.parsing import parse_integer, parse_time, detect_time_format
from tillhouse.functions.text import is_missing
from tillhouse.operators.frames import union_all
from tillhouse.operators.ranking import top_per_group
from tillhouse.profiling.cells import (
    NAME_COLUMNS,
    cells,
    with_all_column_names,
    value_counts,
    with_column_stats,
    with_column_names,
)
from tillhouse.sources.scratch import stage_aggregation


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each table's size, missing cell count and duplicate row count."""

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        occurrences = col("_copies")
        missing_per_row = col("_missing")
        row_count = zero_if_null(F.sum(occurrences))
        missing_cells = zero_if_null(F.sum(missing_per_row * occurrences))
        return (
            df.groupBy(*df.columns)
            .agg(count("*").alias("_copies"))
            .withColumn(
                "_missing",
                reduce(
                    operator.add,
                    [is_missing(column).cast("int") for column in df.columns],
                ),
            )
            .agg(
                lit(name).alias("table_name"),
                row_count.alias("row_count"),
                lit(len(df.columns)).cast("bigint").alias("column_count"),
                missing_cells.alias("missing_cells"),
                zero_if_null(F.sum(when(missing_per_row > 0, occurrences))).alias(
                    "rows_with_missing"
                ),
                (row_count - count("*")).alias("duplicate_rows"),
                try_divide(missing_cells, row_count * len(df.columns)).alias(
                    "missing_share"
                ),
            )
        )

    return union_all(profile_table(name, df) for name, df in tables.items())


def profile_columns(
    tables: Mapping[str, DataFrame], frequencies: DataFrame | None = None
) -> DataFrame:
    """Compute each column's counts, length statistics and inferred type, parsing each distinct value only once.

    Pass the tables' :func:`value_counts` as ``frequencies`` to avoid recomputing them.
    """
    frequency = col("frequency")
    value = col("value")
    is_integer = parse_integer(value).isNotNull()

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, frequency))

    count_aggs = {
        "missing_count": count_rows_where(value.isNull()),
        "value_count": count_rows_where(value.isNotNull()),
        "distinct_count": count(value),
        "integer_count": count_rows_where(is_integer),
        "time_count": count_rows_where(~is_integer & parse_time(value).isNotNull()),
    }
    length = F.length(value).cast("bigint")
    length_aggs = {
        "min_length": F.min(length),
        "max_length": F.max(length),
        "mean_length": F.sum(length * frequency) / count_aggs["value_count"],
    }
    stats = (
        (frequencies or value_counts(tables))
        .withColumn("value", when(~is_missing(value), value))
        .groupBy("column")
        .agg(*[expr.alias(name) for name, expr in (count_aggs | length_aggs).items()])
    )
    value_count = col("value_count")
    distinct_count = col("distinct_count")
    likely_type = when(col("integer_count") * 2 > value_count, "integer").when(
        col("time_count") * 2 > value_count, "time"
    )
    return with_all_column_names(tables, stats, list(count_aggs)).select(
        *NAME_COLUMNS,
        *count_aggs,
        likely_type.otherwise("text").alias("likely_type"),
        *length_aggs,
        (distinct_count == 1).alias("is_constant"),
        ((distinct_count == value_count) & (distinct_count > 0)).alias("is_unique"),
    )


def top_values(
    tables: Mapping[str, DataFrame],
    limit: int = 10,
    frequencies: DataFrame | None = None,
) -> DataFrame:
    """Return each column's most frequent values and their share of the column, excluding missing values."""
    counts = (frequencies or value_counts(tables)).where(~is_missing("value"))
    totals = counts.groupBy("column").agg(F.sum("frequency").alias("value_count"))
    top_counts = top_per_group(
        counts, ["column"], [desc("frequency"), "value"], limit, "value_rank"
    )
    share = col("frequency") / col("value_count")
    return with_column_names(
        tables, stage_aggregation(with_column_stats(top_counts, totals))
    ).select(
        *NAME_COLUMNS,
        "value_rank",
        col("value").alias("raw_value"),
        "frequency",
        share.alias("value_share"),
    )


def time_formats(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count each timestamp column's values by format, including ``missing`` and ``unreadable`` values."""
    time_format = when(isnotnull("time"), detect_time_format("value")).when(
        is_missing("value"), "missing"
    )
    stats = (
        cells(tables)
        .withColumn("time", parse_time("value"))
        .groupBy("column", time_format.otherwise("unreadable").alias("time_format"))
        .agg(
            count("*").alias("value_count"),
            F.min("time").alias("earliest"),
            F.max("time").alias("latest"),
        )
    )
    return with_column_names(tables, stats)


def missing_patterns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows by combination of missing columns; ``missing_columns`` is empty for complete rows."""
    patterns = union_all(
        df.select(
            lit(name),
            concat_ws(
                ",",
                *[when(is_missing(column), column) for column in sorted(df.columns)],
            ),
        ).toDF("table_name", "missing_columns")
        for name, df in tables.items()
    )
    return patterns.groupBy("table_name", "missing_columns").agg(
        count("*").alias("row_count")
    )
