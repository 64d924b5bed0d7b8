"""Skew-tolerant joins to lookup tables.

Only a fixed-size Bloom filter is always broadcast. Adaptive query execution (AQE) broadcasts other inputs
when runtime statistics show they are small, and otherwise splits skewed partitions across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    isnotnull,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tillhouse.functions.numbers import zero_if_null

# The number of 64-bit words in a Bloom filter.
FILTER_WORDS = 1 << 19


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` that may itself be aggregated by ``keys``.

    Spark can only split a skewed join if both sides come directly from a shuffle. A plain join would
    run in the final aggregation stage and send all rows of a hot key to one task. Null-safe equality
    uses a different partitioning, which forces a separate shuffle of the lookup so the join can be split.
    """
    if not nulls_match:
        lookup = drop_null_keys(lookup, keys)
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(lookup.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def matched_rows(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], *, nulls_match: bool = False
) -> DataFrame:
    """Return rows whose key exists in ``other`` (left semi join). Multiple matches do not duplicate rows."""
    return join_lookup(
        rows, other.select(*keys).distinct(), keys, "left_semi", nulls_match=nulls_match
    )


def unmatched_rows(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], *, nulls_match: bool = False
) -> DataFrame:
    """Return rows whose key does not exist in ``other`` (left anti join)."""
    return join_lookup(
        rows, other.select(*keys).distinct(), keys, "left_anti", nulls_match=nulls_match
    )


def split_by_possible_match(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible matches and definite non-matches using a Bloom filter.

    Null keys match each other. The false positive rate grows with the number of keys in ``other``, so the
    possible matches still need an exact join. Each output rescans ``rows``.
    """
    key_hash = xxhash64(*[col(key).try_cast(rows.schema[key].dataType) for key in keys])
    word_index = pmod(shiftright(key_hash, 12), lit(FILTER_WORDS))
    first_bit, second_bit = (
        call_function(
            "shiftleft",
            lit(1).cast("bigint"),
            shiftright(key_hash, shift).bitwiseAND(63).cast("int"),
        )
        for shift in (0, 6)
    )
    bitmask = first_bit.bitwiseOR(second_bit)
    bloom_filter = other.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    probed = rows.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    might_match = zero_if_null("_bits").bitwiseAND(bitmask) == bitmask
    return probed.where(might_match).drop(*bloom_filter.columns), probed.where(
        ~might_match
    ).drop(*bloom_filter.columns)


def prefiltered_semi_join(
    rows: DataFrame,
    small_df: DataFrame,
    keys: Sequence[str],
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Semi join a stored table to a much smaller key set, shuffling only the rows that pass a Bloom filter."""
    return matched_rows(
        split_by_possible_match(rows, small_df, keys)[0],
        small_df,
        keys,
        nulls_match=nulls_match,
    )


def drop_null_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    for key in keys:
        rows = rows.where(isnotnull(key))
    return rows


def remap_foreign_key(
    rows: DataFrame, crosswalk: DataFrame, key: str, target_column: str, unknown_id: int
) -> DataFrame:
    """Replace a foreign ``key`` with the crosswalk's ``target_column``, falling back to ``unknown_id``."""
    joined = rows.join(crosswalk.select(key, target_column), key, "left")
    return joined.withColumn(key, coalesce(target_column, lit(unknown_id))).select(
        *rows.columns
    )


def zero_fill(dimension: DataFrame, totals: DataFrame, key: str) -> DataFrame:
    """Left join a dimension to per-key ``totals``, filling missing measures with zero."""
    measures = [name for name in totals.columns if name != key]
    return join_lookup(dimension, totals, [key], "left").withColumns(
        {name: zero_if_null(name) for name in measures}
    )
