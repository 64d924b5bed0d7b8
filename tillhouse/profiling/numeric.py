"""Exact profiles of tables whose columns are all 64-bit integers. Nulls are skipped."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    sqrt,
    try_divide,
    when,
)

from tillhouse.functions.numbers import zero_if_null, integer_divide, widen_to_decimal
from tillhouse.operators.ranking import running_totals
from tillhouse.profiling.cells import (
    with_all_column_names,
    value_counts,
    with_column_stats,
    with_column_names,
)

PERCENTILES = (5, 25, 50, 75, 95)


def profile_numeric_columns(
    tables: Mapping[str, DataFrame], percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute each column's counts, range, moments and linearly interpolated quantiles.

    Spark's exact percentile collects a column's distinct values in one task. To avoid that, this derives each
    value's position from distributed running totals and selects only the values at the required positions.
    """
    value = col("value")
    frequency = col("frequency")
    total = F.sum("frequency")
    cumulative_counts = running_totals(
        value_counts(tables).where(value.isNotNull()),
        ["column"],
        ["value"],
        ["frequency"],
    )

    # Split the mean into an exact integer and a fraction to avoid losing precision in the deviations of large values.
    exact_sum = F.sum(widen_to_decimal(value) * frequency)
    means = cumulative_counts.groupBy("column").agg(
        integer_divide(exact_sum, total).alias("whole"),
        ((exact_sum % total).cast("double") / total).alias("fraction"),
    )
    deviation = (widen_to_decimal(value) - col("whole")).cast("double") - col(
        "fraction"
    )
    m2, m3, m4 = [
        F.sum(F.pow(deviation, power) * frequency) / total for power in (2, 3, 4)
    ]

    stats = (
        with_column_stats(cumulative_counts, means)
        .groupBy("column")
        .agg(
            total.alias("value_count"),
            F.sum(when(value == 0, frequency)).alias("zero_count"),
            F.sum(when(value < 0, frequency)).alias("negative_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.max(col("whole") + col("fraction")).alias("mean_value"),
            sqrt(try_divide(m2 * total, total - 1)).alias("std_dev"),
            *[
                _quantile(percentile).alias(f"p{percentile:02d}")
                for percentile in percentiles
            ],
            try_divide(m3, F.pow(m2, 1.5)).alias("skew"),
            (try_divide(m4, m2 * m2) - 3).alias("excess_kurtosis"),
        )
    )
    return with_all_column_names(
        tables, stats, ["value_count", "zero_count", "negative_count"]
    )


def _quantile(percentile: int) -> Column:
    scaled_position = (col("frequency_total") - 1) * percentile

    def value_at(position: Column) -> Column:
        return F.max(when(col("frequency_before") <= position, col("value"))).cast(
            "double"
        )

    position = integer_divide(scaled_position, lit(100))
    lower = value_at(position)
    upper = value_at(position + 1)
    return lower + (upper - lower) * F.max(scaled_position % 100) / 100


def histograms(tables: Mapping[str, DataFrame], bins: int = 50) -> DataFrame:
    """Compute equal-width histograms from each column's minimum to its maximum, including empty bins.

    A constant column has a single bin. Binning uses integer arithmetic to avoid rounding errors at bin edges.
    """
    counts = value_counts(tables).where(isnotnull("value"))
    ranges = counts.groupBy("column").agg(
        F.min("value").alias("low"), F.max("value").alias("high")
    )
    min_value = widen_to_decimal(col("low"))
    bin_number = col("bin_number")
    value_range = col("high") - min_value
    last_bin = when(value_range > 0, bins - 1).otherwise(0).cast("bigint")
    assigned_bin = least(
        integer_divide(
            (col("value") - min_value) * bins, greatest(value_range, lit(1))
        ),
        last_bin,
    )
    bin_counts = (
        with_column_stats(counts, ranges)
        .groupBy("column", assigned_bin.alias("bin_number"))
        .agg(F.sum("frequency").alias("frequency"))
    )
    stats = (
        ranges.withColumn("bin_number", explode(sequence(lit(0), last_bin)))
        .join(bin_counts, ["column", "bin_number"], "left")
        .select(
            "column",
            bin_number,
            ((min_value * bins + bin_number * value_range).cast("double") / bins).alias(
                "bin_start"
            ),
            (
                (min_value * bins + (bin_number + 1) * value_range).cast("double")
                / bins
            ).alias("bin_end"),
            zero_if_null("frequency").alias("frequency"),
        )
    )
    return with_column_names(tables, stats)
