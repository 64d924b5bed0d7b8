"""Pairwise correlations and associations between the columns of a table."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    struct,
    try_divide,
    when,
)

from tillhouse.functions.numbers import widen_to_decimal
from tillhouse.functions.text import missing_to_null
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.ranking import running_totals
from tillhouse.profiling.cells import cells, column_offsets
from tillhouse.session import BULK_SETTINGS, AGGREGATION_SETTINGS, default_settings
from tillhouse.sources.scratch import stage

PAIR_COLUMNS = ["table_name", "column_a", "column_b"]

# Maximum number of distinct values for which a column's rank lookup is broadcast.
_LOW_CARDINALITY_THRESHOLD = 10_000


def correlations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute Pearson and Spearman correlations for each pair of a table's integer columns.

    Each pair uses only the rows where both columns are non-null, so a value's rank depends on the other column.
    Ranks for all pairs are computed on the distinct values and joined back once per column, to be used instead of
    its values. Pearson's coefficient needs no join, so it is computed in a separate pass.
    """
    tables = {
        name: df.select(*sorted(df.columns))
        for name, df in tables.items()
        if len(df.columns) > 1
    }
    ranks = _centred_ranks(tables)
    stats = ranks.groupBy("column").agg(count("*"), F.min("value")).collect()
    distinct_counts, min_values = ({row[0]: row[i] for row in stats} for i in (1, 2))

    def correlate(name: str, offset: int) -> DataFrame:
        ranked = tables[name]
        columns = tables[name].columns
        indices = {column: index for index, column in enumerate(columns, offset)}
        cardinality = {
            column: distinct_counts.get(index, 0) for column, index in indices.items()
        }
        # Each join widens the rows for later shuffles, so join by ascending cardinality, with broadcast joins last.
        for column in sorted(
            columns,
            key=lambda column: (
                cardinality[column] <= _LOW_CARDINALITY_THRESHOLD,
                cardinality[column],
            ),
        ):
            pair_ranks = [
                col(f"rank_{i}").alias(f"{column}/{other}")
                for i, other in enumerate(columns)
            ]
            lookup = ranks.where(col("column") == indices[column]).select(
                col("value").alias(column), *pair_ranks
            )
            ranked = ranked.join(
                (
                    broadcast(lookup)
                    if cardinality[column] <= _LOW_CARDINALITY_THRESHOLD
                    else lookup
                ),
                column,
                "left",
            )
        # Subtract the column minimum before casting to double, so that large IDs do not lose precision.
        shifted = tables[name].withColumns(
            {
                column: (widen_to_decimal(col(column)) - min_values.get(index, 0)).cast(
                    "double"
                )
                for column, index in indices.items()
            }
        )

        def aggregate_pairs(
            df: DataFrame, build_aggs: Callable[[str, str], list[Column]]
        ) -> DataFrame:
            pairs = [
                struct(
                    lit(a).alias("column_a"),
                    lit(b).alias("column_b"),
                    *build_aggs(a, b),
                )
                for a, b in combinations(columns, 2)
            ]
            return df.agg(array(*pairs).alias("pairs")).select(inline("pairs"))

        coefficients = aggregate_pairs(shifted, _pearson).join(
            aggregate_pairs(ranked, _spearman), PAIR_COLUMNS[1:]
        )
        # Floating-point error can give a constant column a tiny variance, but its centred ranks are exactly 0.
        pearson = when(isnotnull("spearman"), col("pearson"))
        return coefficients.withColumn("pearson", pearson).select(
            lit(name).alias("table_name"), "*"
        )

    return union_all(
        correlate(name, offset) for name, offset in column_offsets(tables).items()
    )


def _centred_ranks(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute a centred ``rank_<n>`` per column and value, over the rows where the n-th column is non-null.

    The rank is the number of rows with a smaller value minus the number with a larger one. This is twice the
    offset of the value's average rank from the midpoint, so it gives the same correlation as ordinary ranks.
    """
    weight_columns = [
        f"ties_{i}" for i in range(max(len(df.columns) for df in tables.values()))
    ]
    tie_counts = (
        cells(tables, lambda df: array(*map(isnotnull, df.columns)).alias("filled"))
        .where(isnotnull("value"))
        .groupBy("column", "value")
        .agg(
            *[
                count_if(get("filled", i)).alias(weight)
                for i, weight in enumerate(weight_columns)
            ]
        )
    )
    ranks = [
        (2 * col(f"{weight}_before") + col(weight) - col(f"{weight}_total")).alias(
            f"rank_{i}"
        )
        for i, weight in enumerate(weight_columns)
    ]
    with default_settings(
        tie_counts.sparkSession, BULK_SETTINGS | AGGREGATION_SETTINGS
    ):
        return running_totals(tie_counts, ["column"], ["value"], weight_columns).select(
            "column", "value", *ranks
        )


def _pearson(a: str, b: str) -> list[Column]:
    pearson = try_divide(regr_sxy(a, b), sqrt(regr_sxx(a, b)) * sqrt(regr_syy(a, b)))
    return [
        count_if(isnotnull(a) & isnotnull(b)).alias("pair_count"),
        pearson.alias("pearson"),
    ]


def _spearman(a: str, b: str) -> list[Column]:
    rank_a = col(f"{a}/{b}").cast("double")
    rank_b = col(f"{b}/{a}").cast("double")
    both_non_null = rank_a.isNotNull() & rank_b.isNotNull()
    norm_a, norm_b = [
        sqrt(F.sum(when(both_non_null, rank * rank))) for rank in (rank_a, rank_b)
    ]
    return [try_divide(F.sum(rank_a * rank_b), norm_a * norm_b).alias("spearman")]


def associations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute Cramér's V for each pair of a table's text columns, from 0 (independent) to 1 (fully associated).

    Uses the rows where neither value is missing and applies the bias correction of Bergsma (2013). The result is
    null if either column is constant or unique. Only observed combinations are counted, never the full
    contingency table.
    """

    def explode_pairs(name: str, df: DataFrame) -> DataFrame:
        cleaned = df.select(*map(missing_to_null, df.columns))
        pairs = [
            struct(
                lit(a).alias("column_a"),
                lit(b).alias("column_b"),
                col(a).alias("a"),
                col(b).alias("b"),
            )
            for a, b in combinations(sorted(df.columns), 2)
        ]
        return cleaned.select(
            lit(name).alias("table_name"), inline(array(*pairs))
        ).dropna()

    value_pairs = union_all(
        explode_pairs(name, df) for name, df in tables.items() if len(df.columns) > 1
    )
    observed = stage(
        value_pairs.groupBy(*PAIR_COLUMNS, "a", "b").agg(count("*").alias("both"))
    )
    marginals = observed.groupBy(*PAIR_COLUMNS, "a").agg(
        F.sum("both").alias("all_a"), count("*").alias("partners")
    )
    # If a value occurs in only one combination, its marginal total equals the joint count. Omitting such values
    # keeps near-unique columns, such as emails, out of the lookup.
    marginal_lookup = marginals.where(col("partners") > 1).drop("partners")
    share_of_a = col("both") / coalesce("all_a", "both")
    totals_by_b = (
        join_lookup(observed, marginal_lookup, [*PAIR_COLUMNS, "a"], "left")
        .groupBy(*PAIR_COLUMNS, "b")
        .agg(
            F.sum("both").alias("both"),
            F.sum(share_of_a).alias("of_a"),
            F.sum(share_of_a * col("both")).alias("weighted"),
        )
    )

    # The shares for each value of "a" add up to 1, so their total is the distinct count of "a".
    dof_a = F.round(F.sum("of_a")) - 1
    dof_b = count("*") - 1.0
    dof_total = F.sum("both") - 1
    phi2_plus_one = F.sum(col("weighted") / col("both"))
    corrected_phi2 = greatest(
        phi2_plus_one - 1 - try_divide(dof_a * dof_b, dof_total), lit(0.0)
    )
    max_phi2 = least(
        *[dof - try_divide(dof * dof, dof_total) for dof in (dof_a, dof_b)]
    )
    cramers_v = when(
        max_phi2 > 0, F.round(least(sqrt(corrected_phi2 / max_phi2), lit(1.0)), 6)
    )
    return totals_by_b.groupBy(*PAIR_COLUMNS).agg(
        F.sum("both").alias("pair_count"), cramers_v.alias("cramers_v")
    )
