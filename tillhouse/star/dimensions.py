"""Customer, product and date dimensions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    date_format,
    element_at,
    explode,
    inline,
    lit,
    make_date,
    sequence,
    struct,
    trunc,
    year,
)

from tillhouse.functions.dates import date_parts, iso_weekday, utc_day, year_month
from tillhouse.operators.frames import create_literal_df, union_all

# The unknown member for orders with no matching customer, and the default for a null product category.
UNKNOWN_CUSTOMER_ID = -1
UNKNOWN_CUSTOMER_NAME = "Client inconnu"
DEFAULT_CATEGORY = "Non catégorisé"

# The calendar's default date range and French month and day names.
FIRST_DAY = date(2023, 1, 1)
LAST_DAY = date(2026, 12, 31)
MONTH_NAMES = "Janvier Février Mars Avril Mai Juin Juillet Août Septembre Octobre Novembre Décembre".split()
DAY_NAMES = "Lundi Mardi Mercredi Jeudi Vendredi Samedi Dimanche".split()


def dim_customer(customers: DataFrame) -> DataFrame:
    """Build the customer dimension: deduplicated customers without contact details, plus the unknown member."""
    unknown_member = create_literal_df(
        customers.sparkSession,
        [(UNKNOWN_CUSTOMER_ID, UNKNOWN_CUSTOMER_NAME)],
        "customer_id bigint, full_name string",
    )
    known_customers = customers.select(
        "customer_id", "full_name", "city", "country", "signup_date"
    )
    return known_customers.unionByName(unknown_member, allowMissingColumns=True)


def dim_product(products: DataFrame) -> DataFrame:
    """Build the product dimension. Inactive products are included because historical sales reference them."""
    product_attributes = products.select(
        "product_id", "product_name", "category", "unit_price", "unit_cost", "status"
    )
    return product_attributes.fillna({"category": DEFAULT_CATEGORY})


def dim_calendar(
    spark: SparkSession,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
    month_names: Sequence[str] = MONTH_NAMES,
    day_names: Sequence[str] = DAY_NAMES,
) -> DataFrame:
    """Build the date dimension with one row per day from ``first_day`` to ``last_day``, inclusive."""
    if last_day < first_day:
        raise ValueError(
            f"the calendar ends on {last_day}, before it starts on {first_day}"
        )
    month = F.month("calendar_day")
    weekday = iso_weekday("calendar_day")
    return date_spine(
        create_literal_df(
            spark, [(first_day, last_day)], "first_day date, last_day date"
        )
    ).select(
        "calendar_day",
        year("calendar_day").cast("bigint").alias("year_number"),
        month.cast("bigint").alias("month_number"),
        element_at(lit(list(month_names)), month).alias("month_name"),
        year_month("calendar_day").alias("year_month"),
        weekday.cast("bigint").alias("weekday_number"),
        element_at(lit(list(day_names)), weekday).alias("day_name"),
        (weekday >= 6).alias("is_weekend"),
    )


def date_spine(date_ranges: DataFrame) -> DataFrame:
    """Explode each inclusive ``first_day`` to ``last_day`` range into one row per ``calendar_day``."""
    days = sequence("first_day", "last_day")
    return date_ranges.withColumn("calendar_day", explode(days)).drop(
        "first_day", "last_day"
    )


def date_hierarchy(
    tables: Mapping[str, DataFrame], date_columns: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Build a drill-down hierarchy for each date or timestamp column, extending its range to full calendar years."""
    date_ranges = union_all(
        _years_spanned(name, tables[name], columns)
        for name, columns in date_columns.items()
    )
    return (
        date_spine(date_ranges)
        .withColumns(date_parts("calendar_day"))
        .select(
            "source_column",
            "calendar_day",
            "year_number",
            "quarter_number",
            concat(lit("Qtr "), "quarter_number").alias("quarter_name"),
            "month_number",
            date_format("calendar_day", "MMMM").alias("month_name"),
            "day_of_month",
        )
    )


def _years_spanned(table_name: str, df: DataFrame, columns: Sequence[str]) -> DataFrame:
    def build_date_range(column: str) -> Column:
        day = utc_day(column) if dict(df.dtypes)[column] == "timestamp" else col(column)
        return struct(
            lit(f"{table_name}.{column}").alias("source_column"),
            trunc(F.min(day), "year").alias("first_day"),
            make_date(year(F.max(day)), lit(12), lit(31)).alias("last_day"),
        )

    return df.agg(array(*map(build_date_range, columns)).alias("spans")).select(
        inline("spans")
    )
