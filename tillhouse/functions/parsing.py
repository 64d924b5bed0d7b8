"""Parsers for numbers and timestamps in raw strings. Unparseable values become null."""

from __future__ import annotations

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    substring,
    substring_index,
    trim,
    try_to_timestamp,
    when,
)

from tillhouse.functions import ColumnOrName

# Timestamp formats found in the feeds. Dates with slashes are day-first; those with dashes are year- or month-first.
TIME_FORMATS = (
    "yyyy-M-d H:m:s",
    "yyyy-M-d",
    "d/M/yyyy H:m:s",
    "d/M/yyyy H:m",
    "d/M/yyyy",
    "M-d-yyyy H:m:s",
    "M-d-yyyy H:m",
    "M-d-yyyy",
)


def parse_integer(text: ColumnOrName) -> Column:
    """Parse an optional sign and ASCII digits as a 64-bit integer: `` 007 `` is 7, ``12.0`` is null."""
    trimmed = trim(text)
    # The cast alone would accept leading and trailing tabs and line breaks. Checking both ends is cheaper than a regex.
    has_valid_start = (trimmed >= "+") & (trimmed < ":")
    ends_with_digit = lit(string.digits).contains(substring(trimmed, -1, 1))
    return when(has_valid_start & ends_with_digit, trimmed.try_cast("bigint"))


def parse_price(text: ColumnOrName) -> Column:
    """Parse the integer before the first space: ``7300 XOF`` is 7300, but ``7 300 XOF`` is 7."""
    return parse_integer(substring_index(trim(text), " ", 1))


def parse_time(text: ColumnOrName, formats: Sequence[str] = TIME_FORMATS) -> Column:
    """Parse a UTC timestamp using the first matching format in ``formats``. Invalid dates and times become null.

    Formats may use ``yyyy``, ``M``, ``d``, ``H``, ``m`` and ``s``. Values are checked against each format's
    regex before parsing, because every failed parse incurs the cost of a JVM exception.
    """
    trimmed = trim(text)
    utc_text = concat(trimmed, lit("Z"))
    return coalesce(
        *[
            when(
                trimmed.rlike(_time_format_to_regex(fmt)),
                try_to_timestamp(utc_text, lit(f"{fmt}X")),
            )
            for fmt in formats
        ]
    )


def detect_time_format(
    text: ColumnOrName, formats: Sequence[str] = TIME_FORMATS
) -> Column:
    """Return the first format in ``formats`` whose pattern matches the text, without validating the date."""
    trimmed = trim(text)
    return coalesce(
        *[when(trimmed.rlike(_time_format_to_regex(fmt)), fmt) for fmt in formats]
    )


def _time_format_to_regex(time_format: str) -> str:
    pattern = re.sub("[MdHms]+", "[0-9]{1,2}", re.escape(time_format))
    return "^" + pattern.replace("yyyy", "(?!0000)[0-9]{4}") + r"\z"


# The parser for each declared feed column type. Text columns need no parser.
PARSERS = {"integer": parse_integer, "price": parse_price, "time": parse_time}
