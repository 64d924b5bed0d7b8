"""Date and timestamp expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    dayofmonth,
    expr,
    floor,
    month,
    quarter,
    timestamp_add,
    timestamp_seconds,
    unix_date,
    unix_seconds,
    weekday,
    year,
)

from tillhouse.functions import ColumnOrName

SECONDS_PER_DAY = 86_400


def utc_day(timestamp: ColumnOrName) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(day: ColumnOrName) -> Column:
    return timestamp_seconds(unix_date(day).cast("bigint") * SECONDS_PER_DAY)


def format_utc_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add("SECOND", unix_seconds(timestamp), epoch).cast("string")


def year_month(day: ColumnOrName) -> Column:
    return date_format(day, "yyyy-MM")


def iso_weekday(day: ColumnOrName) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return weekday(day) + 1


def date_parts(day: ColumnOrName) -> dict[str, Column]:
    """Return the year, quarter, month and day expressions, in that order, keyed by column name."""
    extractors = {
        "year_number": year,
        "quarter_number": quarter,
        "month_number": month,
        "day_of_month": dayofmonth,
    }
    return {name: extract(day).cast("bigint") for name, extract in extractors.items()}
