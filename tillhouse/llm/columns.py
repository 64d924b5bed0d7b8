"""Column expressions shared by the corpus operators. All run inside the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    inline,
    isnull,
    lit,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.functions import ColumnOrName

WHITESPACE = " \t\n\x0b\x0c\r"
# In Java regular expressions, \s matches exactly these six characters.
WHITESPACE_PATTERN = r"\s"
WORD_PATTERN = r"\S+"


def empty_if_null(text: ColumnOrName) -> Column:
    return coalesce(text, lit(""))


def words(text: ColumnOrName) -> Column:
    """Split text into words on ASCII whitespace. Returns an empty array for null."""
    return regexp_extract_all(empty_if_null(text), lit(WORD_PATTERN), 0)


def word_count(text: ColumnOrName) -> Column:
    return size(words(text)).cast("bigint")


def index_range(count: Column) -> Column:
    """Return the integers from 0 to ``count - 1``. Unlike ``sequence``, this never produces a descending range."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def content_hash(*columns: ColumnOrName) -> Column:
    """Return a 64-bit hash of the column values and their null flags."""
    return xxhash64(*columns, *map(isnull, columns))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` references it."""
    return transform(array(value), body)[0]


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row.

    Catalyst may inline the expression of an ordinary column into downstream filters and lambda functions, where
    it would be re-evaluated for every array element. It never inlines the output of a generator.
    """
    return rows.select(
        "*",
        inline(array(struct(*[value.alias(name) for name, value in columns.items()]))),
    )
