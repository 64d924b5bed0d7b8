"""Approximate profiles. Tasks exchange fixed-size sketches, so the values themselves are never shuffled."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    count,
    explode,
    get,
    isnotnull,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    posexplode,
    when,
)

from tillhouse.functions.text import is_missing, missing_to_null
from tillhouse.profiling.cells import (
    NAME_COLUMNS,
    cells,
    with_all_column_names,
    with_column_names,
)
from tillhouse.profiling.numeric import PERCENTILES


def distinct_estimates(
    tables: Mapping[str, DataFrame], standard_error: float = 0.01
) -> DataFrame:
    """Estimate the distinct count of each text column using HyperLogLog++."""
    stats = (
        cells(tables)
        .where(~is_missing("value"))
        .groupBy("column")
        .agg(
            count("*").alias("value_count"),
            approx_count_distinct("value", standard_error).alias("distinct_estimate"),
        )
    )
    return with_all_column_names(tables, stats, ["value_count", "distinct_estimate"])


def quantile_estimates(
    tables: Mapping[str, DataFrame],
    percentiles: Sequence[int] = PERCENTILES,
    rank_error: float = 0.0001,
) -> DataFrame:
    """Estimate the percentiles of each integer column to within ``rank_error``.

    A KLL sketch stores 64-bit values exactly, so every estimate is an actual value from the column. The rank error
    bound holds with 99% probability, and much larger errors are extremely unlikely.
    """
    # Derive the sketch size from the rank error, using the formula in the DataSketches documentation.
    sketch_size = math.ceil((2.296 / rank_error) ** (1 / 0.9723))
    ranks = lit([percentile / 100 for percentile in percentiles])
    sketch = kll_sketch_agg_bigint("value", sketch_size)
    estimates = when(count("value") > 0, kll_sketch_get_quantile_bigint(sketch, ranks))
    stats = (
        cells(tables)
        .groupBy("column")
        .agg(count("value").alias("value_count"), estimates.alias("estimates"))
    )
    exploded_percentiles = posexplode(
        lit(list(percentiles)).cast("array<bigint>")
    ).alias("position", "quantile_pct")
    return (
        with_all_column_names(tables, stats, ["value_count"])
        .select("*", exploded_percentiles)
        .select(
            *NAME_COLUMNS,
            "quantile_pct",
            "value_count",
            get("estimates", "position").alias("estimate"),
        )
    )


def frequent_values(
    tables: Mapping[str, DataFrame], min_share: float = 0.01
) -> DataFrame:
    """Find the values that make up at least ``min_share`` of a text column's non-missing values.

    A Misra-Gries pass yields at most ``2 / min_share`` candidates per column, including every frequent
    value. This bound makes them safe to broadcast to a second pass, which counts them exactly.
    """
    candidates = {
        name: df.select(*map(missing_to_null, df.columns)).freqItems(
            df.columns, min_share / 2
        )
        for name, df in tables.items()
    }
    candidate_lookup = (
        cells(candidates)
        .withColumn("value", explode("value"))
        .withColumn("raw_value", col("value"))
    )
    counts = (
        cells(tables)
        .where(~is_missing("value"))
        .join(broadcast(candidate_lookup), ["column", "value"], "left")
        .groupBy("column", "raw_value")
        .agg(count("*").alias("frequency_estimate"))
        # Each column has one row per candidate, plus one with a null raw_value for all other values.
        .withColumn(
            "value_count",
            F.sum("frequency_estimate").over(Window.partitionBy("column")),
        )
    )
    return (
        with_column_names(tables, counts)
        .where(
            isnotnull("raw_value")
            & (col("frequency_estimate") / col("value_count") >= min_share)
        )
        .select(*NAME_COLUMNS, "raw_value", "value_count", "frequency_estimate")
    )
