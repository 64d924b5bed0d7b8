"""Profiling queries for the five raw feeds in a feed folder."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.profiling import numeric, relations, sketches, text
from tillhouse.profiling.audit import (
    MEASURES,
    numeric_columns,
    raw_columns,
    write_audit_reports,
)
from tillhouse.sources.feeds import FeedFolder
from tillhouse.sources.scratch import scratch_path


def profile_tables(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the size, missing cell count and duplicate row count of each feed."""
    return text.profile_tables(raw_columns(FeedFolder(spark, feed_dir)))


def profile_columns(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the inferred type, counts and length statistics of each raw column."""
    return text.profile_columns(raw_columns(FeedFolder(spark, feed_dir)))


def profile_top_values(
    spark: SparkSession, feed_dir: str, limit: int = 10
) -> DataFrame:
    """Return each raw column's most frequent values, to reveal spelling variants, placeholders and hot keys."""
    return text.top_values(raw_columns(FeedFolder(spark, feed_dir)), limit)


def profile_time_formats(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Count order and sign-up timestamps by format."""
    return text.time_formats(raw_columns(FeedFolder(spark, feed_dir), "time"))


def profile_missing_patterns(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Count each feed's rows by combination of missing columns."""
    return text.missing_patterns(raw_columns(FeedFolder(spark, feed_dir)))


def profile_numeric(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compute the range, moments and exact quantiles of prices, costs, quantities and amounts."""
    return numeric.profile_numeric_columns(
        numeric_columns(FeedFolder(spark, feed_dir), MEASURES)
    )


def profile_histograms(spark: SparkSession, feed_dir: str, bins: int = 50) -> DataFrame:
    """Compute equal-width histograms of prices, costs, quantities and amounts."""
    return numeric.histograms(
        numeric_columns(FeedFolder(spark, feed_dir), MEASURES), bins
    )


def profile_correlations(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compute Pearson and Spearman correlations between each feed's numeric columns, including IDs."""
    return relations.correlations(numeric_columns(FeedFolder(spark, feed_dir)))


def profile_associations(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Measure the pairwise association between each feed's text columns."""
    return relations.associations(raw_columns(FeedFolder(spark, feed_dir), "text"))


def approx_distinct_profile(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Estimate the distinct count of each raw column, with a standard error of 1%."""
    return sketches.distinct_estimates(raw_columns(FeedFolder(spark, feed_dir)))


def approx_quantile_profile(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Estimate quantiles of prices, costs, quantities and amounts, with a rank error well under 0.1%."""
    return sketches.quantile_estimates(
        numeric_columns(FeedFolder(spark, feed_dir), MEASURES)
    )


def approx_frequent_values(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Find the values that make up at least 1% of a raw column, without counting every distinct value."""
    return sketches.frequent_values(raw_columns(FeedFolder(spark, feed_dir)))


def audit_report(
    spark: SparkSession, feed_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a report with all profiles and alerts for each feed, and return their findings."""
    return write_audit_reports(
        FeedFolder(spark, feed_dir), output_dir or scratch_path(spark, "audit")
    )
