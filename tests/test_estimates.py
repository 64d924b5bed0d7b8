"""Tests for approximate profiling: quantiles, frequent values and distinct counts."""

import json

import pytest
from pyspark.sql.functions import col, when
from tests.support.compare import rows
from tillhouse.profiling import sketches


@pytest.fixture(params=["larger_sample_dir", "awkward_dir", "empty_dir"])
def feed_dir(request):
    return request.getfixturevalue(request.param)


def test_quantile_estimates_preserve_large_integer_precision(spark):
    amounts_df = spark.range(2**53 + 1, 2**53 + 200, 2)
    assert rows(
        sketches.quantile_estimates({"amounts": amounts_df}, [50]), "estimate"
    ) == [(2**53 + 99,)]


def test_frequent_value_is_detected_in_mostly_null_column(spark):
    sparse_col = when(col("id") % 1000 == 0, "hot").when(
        col("id") % 10 == 0, col("id").cast("string")
    )
    df = spark.range(100_000, numPartitions=7).select(sparse_col.alias("code"))
    assert rows(sketches.frequent_values({"t": df})) == [
        ("t", "code", "hot", 10_000, 100)
    ]


def test_duplicate_rows_do_not_change_distinct_estimate(spark):
    df = spark.range(50_000).select(col("id").cast("string"))
    estimates = rows(
        sketches.distinct_estimates({"once": df, "twice": df.union(df).repartition(3)})
    )
    assert len({estimate for *_, estimate in estimates}) == 1
