"""Data quality audit of the raw feeds: runs every profile and reports alerts on the results."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    create_map,
    explode,
    expr,
    isnotnull,
    lit,
    when,
)

from tillhouse.operators.frames import union_all
from tillhouse.profiling import numeric, relations, text
from tillhouse.profiling.cells import value_counts
from tillhouse.session import (
    BULK_SETTINGS,
    AGGREGATION_SETTINGS,
    default_settings,
    run_concurrently,
)
from tillhouse.sources.feeds import FEEDS, FeedFolder
from tillhouse.sources.scratch import stage

# Numeric columns that are measures rather than IDs.
MEASURES = ("unit_price", "unit_cost", "quantity", "amount")


class Alert(NamedTuple):
    """A rule that fires for each ``section`` row matching the SQL ``condition``; ``figure`` is the value to report."""

    name: str
    section: str
    condition: str
    figure: str


ALERTS = (
    Alert("empty", "overview", "row_count = 0", "row_count"),
    Alert("duplicate_rows", "overview", "duplicate_rows > 0", "duplicate_rows"),
    Alert("constant", "columns", "is_constant", "value_count"),
    Alert("unique", "columns", "is_unique", "value_count"),
    Alert(
        "missing",
        "columns",
        "missing_count > 0.01 * (missing_count + value_count)",
        "missing_count",
    ),
    Alert(
        "unreadable",
        "columns",
        "likely_type != 'text' AND integer_count + time_count < value_count",
        "value_count - integer_count - time_count",
    ),
    Alert(
        "high_cardinality",
        "columns",
        "likely_type = 'text' AND distinct_count > 50",
        "distinct_count",
    ),
    Alert("dominant_value", "top_values", "value_share > 0.5", "value_share"),
    Alert("zeros", "numbers", "zero_count > 0.01 * value_count", "zero_count"),
    Alert("negative", "numbers", "negative_count > 0", "negative_count"),
    Alert("skewed", "numbers", "abs(skew) > 20", "skew"),
    Alert("correlated", "correlations", "abs(spearman) > 0.9", "spearman"),
    Alert("associated", "associations", "cramers_v > 0.9", "cramers_v"),
)

# Profile columns that identify a finding's subject (the profiled columns) and item (a value, bin or format).
_SUBJECT_COLUMNS = ("column_name", "column_a", "column_b", "missing_columns")
_ITEM_COLUMNS = ("raw_value", "bin_number", "time_format")


def raw_columns(feeds: FeedFolder, *types: str) -> dict[str, DataFrame]:
    """Return the raw feeds by table name, optionally selecting only columns of the given declared types."""
    columns_by_feed = {
        feed: feed.columns_of(*types) if types else feed.columns for feed in FEEDS
    }
    return {
        feed.raw_table: feeds.first_export(feed).select(*columns)
        for feed, columns in columns_by_feed.items()
        if columns
    }


def numeric_columns(
    feeds: FeedFolder, subset: Sequence[str] | None = None
) -> dict[str, DataFrame]:
    """Return each feed's integer and price columns, cast to numeric types."""
    columns_by_feed = {
        feed: [
            feed.typed(name)
            for name in feed.columns_of("integer", "price")
            if subset is None or name in subset
        ]
        for feed in FEEDS
    }
    return {
        feed.raw_table: feeds.first_export(feed).select(*columns)
        for feed, columns in columns_by_feed.items()
        if columns
    }


def audit_feeds(feeds: FeedFolder, alerts: Sequence[Alert] = ALERTS) -> DataFrame:
    """Return one row per finding: ``table_name``, ``section``, ``subject``, ``item``, ``statistic`` and ``value``."""
    raw_tables = raw_columns(feeds)
    measures = numeric_columns(feeds, MEASURES)
    profilers = {
        "overview": lambda: text.profile_tables(raw_tables),
        "columns": lambda: text.profile_columns(raw_tables, frequencies),
        "top_values": lambda: text.top_values(raw_tables, frequencies=frequencies),
        "missing_patterns": lambda: text.missing_patterns(raw_tables),
        "time_formats": lambda: text.time_formats(raw_columns(feeds, "time")),
        "numbers": lambda: numeric.profile_numeric_columns(measures),
        "histograms": lambda: numeric.histograms(measures),
        "correlations": lambda: relations.correlations(numeric_columns(feeds)),
        "associations": lambda: relations.associations(raw_columns(feeds, "text")),
    }
    with default_settings(feeds.spark, BULK_SETTINGS | AGGREGATION_SETTINGS):
        frequencies = stage(value_counts(raw_tables))
        profiles = run_concurrently(
            feeds.spark, lambda profiler: stage(profiler()), profilers.values()
        )
    return _build_findings(dict(zip(profilers, profiles, strict=True)), alerts)


def write_audit_reports(feeds: FeedFolder, report_dir: str) -> DataFrame:
    """Write one JSON Lines report per feed to the partition ``table_name=<feed>``, and return the findings."""
    findings = stage(audit_feeds(feeds))
    # Report size depends on column count rather than row count, so each report fits in one file.
    reports = findings.repartition("table_name").sortWithinPartitions(*findings.columns)
    reports.write.option("partitionOverwriteMode", "dynamic").partitionBy(
        "table_name"
    ).json(report_dir, "overwrite")
    return findings


def _build_findings(
    profiles: Mapping[str, DataFrame], alerts: Sequence[Alert]
) -> DataFrame:
    findings = []
    for section, df in profiles.items():
        subject_columns = [name for name in df.columns if name in _SUBJECT_COLUMNS]
        item_columns = [name for name in df.columns if name in _ITEM_COLUMNS]
        id_columns = [
            concat_ws(",", *subject_columns).alias("subject"),
            concat_ws(",", *item_columns).alias("item"),
        ]
        stats_by_section = {
            section: {
                name: col(name)
                for name in df.columns
                if name not in ["table_name", *subject_columns, *item_columns]
            },
            "alerts": {
                alert.name: when(expr(alert.condition), expr(alert.figure))
                for alert in alerts
                if alert.section == section
            },
        }
        # Round doubles: floating-point sums vary slightly between runs, which would add noise to report diffs.
        rounded = df.withColumns(
            {name: F.round(name, 6) for name, dtype in df.dtypes if dtype == "double"}
        )
        for output_section, stats in stats_by_section.items():
            if map_args := [
                arg
                for name, value in stats.items()
                for arg in (lit(name), value.cast("string"))
            ]:
                exploded_stats = explode(create_map(*map_args)).alias(
                    "statistic", "value"
                )
                findings.append(
                    rounded.select(
                        "table_name",
                        lit(output_section).alias("section"),
                        *id_columns,
                        exploded_stats,
                    )
                )
    return union_all(findings).where(isnotnull("value"))
