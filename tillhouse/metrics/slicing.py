"""Aggregate metrics by sales fact columns, dimension attributes and time periods."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    get,
    isnotnull,
    lit,
    posexplode,
    struct,
    trunc,
    when,
)

from tillhouse.functions.dates import date_parts
from tillhouse.functions.numbers import zero_if_null
from tillhouse.graph.vocabulary import CUSTOMER, PRODUCT
from tillhouse.metrics.definitions import (
    OFFICIAL_METRICS,
    from_measures,
    measures_behind,
)
from tillhouse.operators.joins import join_lookup, zero_fill
from tillhouse.segments.rules import labels_of_type
from tillhouse.star.facts import (
    PRICE_COLUMNS,
    remap_order_customers,
    valid_sales,
    with_line_measures,
)

OFFICIAL_METRIC_NAMES = tuple(OFFICIAL_METRICS)
PERIOD = "period"
GRAINS = ("day", "week", "month", "quarter", "year")
LEVELS = ("total", "year", "quarter", "month", "day")


@dataclass(frozen=True)
class Dimension:
    """A dimension table joined to the sales fact on ``fact_key``. Label tables are filtered by ``entity_type``.

    A ``fixed_size`` dimension is broadcast, since its row count depends on its parameters rather than on the data.
    """

    table: str
    key: str
    fact_key: str
    entity_type: str | None = None
    fixed_size: bool = False

    def rows(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        df = broadcast(tables[self.table]) if self.fixed_size else tables[self.table]
        return labels_of_type(df, self.entity_type) if self.entity_type else df


DIMENSIONS = {
    "product": Dimension("dim_product", "product_id", "product_id"),
    "product_features": Dimension("product_features", "product_id", "product_id"),
    "product_segment": Dimension(
        "entity_labels", "entity_id", "product_id", PRODUCT.name
    ),
    "customer": Dimension("dim_customer", "customer_id", "customer_id"),
    "customer_features": Dimension("customer_features", "customer_id", "customer_id"),
    "customer_segment": Dimension(
        "entity_labels", "entity_id", "customer_id", CUSTOMER.name
    ),
    "calendar": Dimension("dim_calendar", "calendar_day", "order_day", fixed_size=True),
}


def aggregate_metrics(
    sales: DataFrame,
    metrics: Sequence[str] = OFFICIAL_METRIC_NAMES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate metrics by sales columns. A group is returned if it has rows for any requested metric."""
    return _aggregate_totals(_aggregate_subtotals(sales, metrics, by), metrics, by)


def query_metrics(
    tables: Mapping[str, DataFrame],
    metrics: Sequence[str] = OFFICIAL_METRIC_NAMES,
    by: Sequence[str] = (),
    where: Mapping[str, Any] | None = None,
    *,
    from_feeds: bool = False,
) -> DataFrame:
    """Compute metrics grouped and filtered by any attributes, joining only the referenced dimensions.

    An attribute is a column of the sales fact (``channel``), a column of one of the ``DIMENSIONS``
    (``customer.country``) or the start of the order's period (``period.month``). ``where`` maps attributes
    to a value, a list of values, or a function that builds a predicate from the column. Output columns omit
    the dimension prefix unless their names would collide.

    With ``from_feeds``, sales are built from the cleaned feeds, and dimensions are joined to products and orders
    before the join to order lines. This avoids further shuffles of the lines when the fact is not materialized.
    """
    where = where or {}
    prefixes = {attribute: attribute.rpartition(".")[0] for attribute in [*by, *where]}
    if unknown := set(prefixes.values()) - {"", PERIOD, *DIMENSIONS}:
        raise ValueError(
            f"unknown dimension {min(unknown)!r}; choose from {', '.join(DIMENSIONS)}"
        )
    periods = {
        _qualified_alias(attr): _period_start(_column_name(attr))
        for attr in prefixes
        if prefixes[attr] == PERIOD
    }
    join_keys = {
        attribute: DIMENSIONS[prefix].fact_key
        for attribute, prefix in prefixes.items()
        if prefix in DIMENSIONS
    }

    def enrich_and_filter(df: DataFrame, *fact_keys: str | None) -> DataFrame:
        """Join the dimensions for ``fact_keys`` and apply their filters. None selects fact and period filters."""
        for name, dimension in DIMENSIONS.items():
            columns = [
                col(_column_name(attr)).alias(_qualified_alias(attr))
                for attr in prefixes
                if prefixes[attr] == name
            ]
            if columns and dimension.fact_key in fact_keys:
                lookup = dimension.rows(tables).select(
                    col(dimension.key).alias(dimension.fact_key), *columns
                )
                df = join_lookup(df, lookup, [dimension.fact_key], "left")
        for attribute, criterion in where.items():
            if join_keys.get(attribute) in fact_keys:
                df = df.where(
                    _filter_condition(col(_qualified_alias(attribute)), criterion)
                )
        return df

    group_columns = [*map(_qualified_alias, by)]
    if from_feeds:
        products = enrich_and_filter(
            tables["clean_products"].select(*PRICE_COLUMNS), "product_id"
        )
        remapped_orders = remap_order_customers(
            tables["clean_orders"], tables["identity_crosswalk"]
        )
        orders = enrich_and_filter(remapped_orders, "customer_id", "order_day")
        sales = with_line_measures(
            tables["clean_order_lines"].join(products, "product_id")
        ).join(orders, "order_id")
        subtotals = _aggregate_subtotals(
            enrich_and_filter(sales.withColumns(periods), None), metrics, group_columns
        )
    else:
        # Join products first when counting orders: pre-aggregating by order and product barely reduces the row count.
        pre_agg_keys = ["product_id"] if _order_grain(metrics) else []
        post_agg_keys = [key for key in join_keys.values() if key not in pre_agg_keys]
        sales = enrich_and_filter(
            tables["fact_sales"].withColumns(periods), None, *pre_agg_keys
        )
        grain = [
            *post_agg_keys,
            *[
                _qualified_alias(attr)
                for attr in by
                if join_keys.get(attr) not in post_agg_keys
            ],
        ]
        subtotals = _aggregate_per_order(
            enrich_and_filter(
                _aggregate_subtotals(sales, metrics, grain), *post_agg_keys
            ),
            metrics,
            group_columns,
        )

    output_names = [*map(_column_name, by), *metrics]
    short_names = {
        _qualified_alias(attr): _column_name(attr)
        for attr in by
        if output_names.count(_column_name(attr)) == 1
    }
    return _aggregate_totals(subtotals, metrics, group_columns).withColumnsRenamed(
        short_names
    )


def metrics_by_time(
    sales: DataFrame,
    metrics: Sequence[str] = OFFICIAL_METRIC_NAMES,
    grains: Sequence[str] = GRAINS,
) -> DataFrame:
    """Aggregate metrics by ``grain`` and ``period_start`` in one pass over the sales. Weeks start on Monday."""

    def build_periods(day_column: str) -> list[Column]:
        return [
            struct(
                lit(grain).alias("grain"),
                _period_start(grain, day_column).alias("period_start"),
            )
            for grain in grains
        ]

    return _sum_contributions(
        _period_contributions(sales, metrics, build_periods),
        metrics,
        ["grain", "period_start"],
    )


def metrics_drilldown(
    sales: DataFrame, metrics: Sequence[str] = OFFICIAL_METRIC_NAMES
) -> DataFrame:
    """Roll up metrics at every level from day to grand total, identified by ``level_name``."""
    date_columns = date_parts("order_day")
    null_parts = dict.fromkeys(date_columns, lit(None).cast("bigint"))

    def build_periods(day_column: str) -> list[Column]:
        parts = list(date_parts(day_column).items())
        levels = [
            {"level_name": lit(level), **null_parts, **dict(parts[:depth])}
            for depth, level in enumerate(LEVELS)
        ]
        return [
            struct(*[value.alias(name) for name, value in level.items()])
            for level in levels
        ]

    # Ensure a grand total row exists even with no sales. The placeholder does not affect its values.
    placeholder = sales.sparkSession.range(1, numPartitions=1).select(
        lit(LEVELS[0]).alias("level_name")
    )
    contributions = _period_contributions(sales, metrics, build_periods).unionByName(
        placeholder, allowMissingColumns=True
    )
    return _sum_contributions(contributions, metrics, ["level_name", *date_columns])


def metrics_by_calendar_day(
    sales: DataFrame, calendar: DataFrame, metrics: Sequence[str]
) -> DataFrame:
    """Return metrics for every calendar day, zero-filling days without sales."""
    daily_metrics = aggregate_metrics(sales, metrics, ["order_day"]).withColumnRenamed(
        "order_day", "calendar_day"
    )
    return zero_fill(calendar, daily_metrics, "calendar_day")


def _period_start(grain: str, day_column: str = "order_day") -> Column:
    if grain not in GRAINS:
        raise ValueError(f"unknown grain {grain!r}; choose from {', '.join(GRAINS)}")
    return col(day_column) if grain == "day" else trunc(day_column, grain)


def _order_grain(metrics: Sequence[str]) -> list[str]:
    counts_orders = any(
        measure.aggregation == "orders" for measure in measures_behind(metrics).values()
    )
    return ["order_id"] if counts_orders else []


def _aggregate_subtotals(
    sales: DataFrame, metrics: Sequence[str], group_columns: Sequence[str]
) -> DataFrame:
    """Pre-aggregate sales by ``group_columns``, and also by order if any metric counts orders."""
    measures = measures_behind(metrics)
    if all(measure.governed for measure in measures.values()):
        sales = valid_sales(sales)
    grain = dict.fromkeys([*group_columns, *_order_grain(metrics)])
    return sales.groupBy(*grain).agg(
        *[measure.subtotal().alias(name) for name, measure in measures.items()]
    )


def _aggregate_per_order(
    subtotals: DataFrame, metrics: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Aggregate to one row per group and order, so a plain count gives the number of distinct orders."""
    if not _order_grain(metrics):
        return subtotals
    grain = dict.fromkeys([*by, "order_id"])
    return subtotals.groupBy(*grain).agg(
        *[F.sum(name).alias(name) for name in measures_behind(metrics)]
    )


def _aggregate_totals(
    subtotals: DataFrame, metrics: Sequence[str], by: Sequence[str]
) -> DataFrame:
    totals = [
        measure.total(col(name)).alias(name)
        for name, measure in measures_behind(metrics).items()
    ]
    return subtotals.groupBy(*by).agg(*totals).select(*by, *map(from_measures, metrics))


def _period_contributions(
    sales: DataFrame,
    metrics: Sequence[str],
    build_periods: Callable[[str], list[Column]],
) -> DataFrame:
    """Compute each day's contribution to every period that contains it.

    An order is counted only on its first day in a period, detected by comparing with its previous qualifying day.
    This lets orders be aggregated before rows are exploded by period. Each window holds one row per day of an order.
    """
    measures = measures_behind(metrics)
    previous_day_columns = {
        name: f"_{name}_earlier"
        for name, measure in measures.items()
        if measure.aggregation == "orders"
    }
    preceding_window = (
        Window.partitionBy("order_id")
        .orderBy("order_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Wrap the day in a struct to distinguish a null order_day from having no previous day.
    previous_day_exprs = [
        F.max(when(col(name) > 0, struct("order_day")))
        .over(preceding_window)
        .alias(day_column)
        for name, day_column in previous_day_columns.items()
    ]
    contributions = (
        _aggregate_subtotals(sales, metrics, ["order_day"])
        .select("*", *previous_day_exprs)
        .groupBy("order_day", *previous_day_columns.values())
        .agg(
            *[
                measure.total(col(name)).alias(name)
                for name, measure in measures.items()
            ]
        )
        .select(
            "*",
            posexplode(array(*build_periods("order_day"))).alias("_level", "_period"),
        )
    )
    for name, day_column in previous_day_columns.items():
        already_counted = isnotnull(day_column) & (
            get(array(*build_periods(f"{day_column}.order_day")), "_level")
            == col("_period")
        )
        contributions = contributions.withColumn(
            name, when(~already_counted, col(name))
        )
    return contributions.select("_period.*", *measures)


def _sum_contributions(
    contributions: DataFrame, metrics: Sequence[str], by: Sequence[str]
) -> DataFrame:
    totals = [
        (
            F.sum(name) if measure.aggregation == "sum" else zero_if_null(F.sum(name))
        ).alias(name)
        for name, measure in measures_behind(metrics).items()
    ]
    return (
        contributions.groupBy(*by)
        .agg(*totals)
        .select(*by, *map(from_measures, metrics))
    )


def _column_name(attribute: str) -> str:
    return attribute.rpartition(".")[2]


def _qualified_alias(attribute: str) -> str:
    return attribute.replace(".", "__")


def _filter_condition(
    column: Column, criterion: Any | Callable[[Column], Column]
) -> Column:
    if callable(criterion):
        return criterion(column)
    return (
        column.isin(*criterion)
        if isinstance(criterion, list | tuple | set)
        else column.eqNullSafe(criterion)
    )
