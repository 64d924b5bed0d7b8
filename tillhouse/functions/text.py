"""Text normalization expressions. Trimming removes spaces only, and nulls are preserved."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnull,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_replace,
    replace,
    startswith,
    substr,
    substring,
    trim,
    upper,
    url_decode,
    when,
)

from tillhouse.functions import ColumnOrName

# Sentinel strings for missing values in the feeds, matched case-insensitively after trimming.
MISSING_MARKERS = ("", "nan")


def lower_trimmed(text: ColumnOrName) -> Column:
    return lower(trim(text))


def upper_trimmed(text: ColumnOrName) -> Column:
    return upper(trim(text))


def capitalize_first(text: ColumnOrName) -> Column:
    """Upper-case the first character and lower-case the rest: ``jEAN pAUL`` becomes ``Jean paul``."""
    trimmed = trim(text)
    return concat(upper(substring(trimmed, 1, 1)), lower(substr(trimmed, lit(2))))


def slugify(text: ColumnOrName) -> Column:
    """Convert a label to snake case: ``Mobile Money`` becomes ``mobile_money``."""
    return replace(lower_trimmed(text), lit(" "), lit("_"))


def blank_to_null(text: ColumnOrName) -> Column:
    return nullif(trim(text), lit(""))


def canonicalize(
    text: ColumnOrName, aliases_by_name: Mapping[str, Sequence[str]]
) -> Column:
    """Map known aliases, given in lower case, to their canonical name. Unmatched values are only trimmed."""
    normalized = lower_trimmed(text)
    return coalesce(
        *[
            when(normalized.isin(*aliases), name)
            for name, aliases in aliases_by_name.items()
        ],
        trim(text),
    )


def full_name(first_name: ColumnOrName, last_name: ColumnOrName) -> Column:
    """Concatenate the first and last name with a space. Return null if either is null."""
    return concat(first_name, lit(" "), last_name)


def digits_only(text: ColumnOrName) -> Column:
    return regexp_replace(text, "[^0-9]+", "")


def strip_prefix(text: ColumnOrName, prefix: str) -> Column:
    start = when(startswith(text, lit(prefix)), len(prefix) + 1).otherwise(1)
    return substr(text, start)


def percent_decode(text: ColumnOrName) -> Column:
    """Decode a percent-encoded path, preserving literal plus signs."""
    return url_decode(replace(text, lit("+"), lit("%2B")))


def is_missing(text: ColumnOrName) -> Column:
    """Return whether a raw value is null, blank or ``nan``. The result is never null."""
    trimmed = trim(text)
    # Check the length first to skip lower-casing, since nearly all values are too long to be a marker.
    is_marker = (octet_length(trimmed) <= max(map(len, MISSING_MARKERS))) & lower(
        trimmed
    ).isin(*MISSING_MARKERS)
    return isnull(text) | is_marker


def missing_to_null(column: str) -> Column:
    return when(~is_missing(column), col(column)).alias(column)
