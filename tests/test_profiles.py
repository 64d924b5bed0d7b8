"""Edge case tests for exact numeric profiling: large values, constant columns and rows with nulls."""

import statistics

import pytest

from tests.support.compare import assert_same_rows, rows
from tillhouse.operators.frames import create_literal_df
from tillhouse.profiling.numeric import histograms, profile_numeric_columns
from tillhouse.profiling.relations import correlations

LARGE_BIGINT = 2**62


def test_correlations_are_accurate_for_ids_beyond_double_precision(spark):
    offsets, sizes = [0, 1, 2, 3, 9], [5, 1, 1, 8, 7]
    records = [
        (LARGE_BIGINT + offset, size, 4)
        for offset, size in zip(offsets, sizes, strict=True)
    ] + [(LARGE_BIGINT + 4, None, 4)]
    actual = rows(
        correlations(
            {
                "t": create_literal_df(
                    spark, records, "id bigint, size bigint, unit bigint"
                )
            }
        )
    )
    pearson = statistics.correlation(offsets, sizes)
    spearman = statistics.correlation([1, 2, 3, 4, 5], [3, 1.5, 1.5, 5, 4])
    undefined = [
        ("t", "id", "unit", 6, None, None),
        ("t", "size", "unit", 5, None, None),
    ]
    assert_same_rows(actual, [("t", "id", "size", 5, pearson, spearman), *undefined])


def test_moments_are_accurate_for_large_values_and_null_when_undefined(spark):
    records = [
        (LARGE_BIGINT, 7, 3),
        (LARGE_BIGINT + 1, 7, None),
        (LARGE_BIGINT + 5, 7, None),
    ]
    profile = profile_numeric_columns(
        {
            "t": create_literal_df(
                spark, records, "huge bigint, constant bigint, single bigint"
            )
        }
    )
    stats = {
        name: values
        for name, *values in rows(
            profile, "column_name", "std_dev", "excess_kurtosis", "p50"
        )
    }
    assert stats["huge"][:2] == pytest.approx([statistics.stdev([0, 1, 5]), -1.5])
    assert (stats["constant"], stats["single"]) == ([0.0, None, 7.0], [None, None, 3.0])


def test_histogram_bins_are_exact_over_full_64_bit_range(spark):
    max_bigint = 2**63 - 1
    df = create_literal_df(
        spark,
        [(-max_bigint, 7), (-1, 7), (0, 7), (max_bigint, 7)],
        "wide bigint, constant bigint",
    )
    bins = rows(histograms({"t": df}, bins=4), "column_name", "bin_number", "frequency")
    assert_same_rows(
        bins,
        [*[("wide", bin_number, 1) for bin_number in range(4)], ("constant", 0, 4)],
    )
