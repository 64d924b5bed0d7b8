"""Watermark filters and upserts for incremental loads."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, unix_micros

from tillhouse.operators.joins import join_lookup, matched_rows, unmatched_rows

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)


def within_lookback(
    watermark: datetime | None, time_column: str, lookback: timedelta
) -> Column:
    """Build a predicate for rows strictly after ``watermark`` (the latest stored time) minus ``lookback``.

    Matches every row if ``watermark`` is None.
    """
    return (
        lit(True)
        if watermark is None
        else unix_micros(time_column) > (watermark - EPOCH - lookback) // MICROSECOND
    )


def latest_time(df: DataFrame, time_column: str) -> datetime | None:
    """Return the maximum value of a timestamp column, in UTC."""
    micros = df.agg(unix_micros(F.max(time_column))).first()[0]
    return None if micros is None else EPOCH + micros * MICROSECOND


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert all ``updates``, replacing every ``target`` row with a matching key. Other rows are unchanged."""
    return unmatched_rows(target, updates, keys, nulls_match=True).unionByName(updates)


def upsert_newer(
    target: DataFrame, updates: DataFrame, keys: Sequence[str], version_column: str
) -> DataFrame:
    """Merge ``updates`` into ``target``, keeping the rows with each updated key's latest version from either side.

    Late-arriving updates never overwrite newer rows, and the rows of one version may arrive in several batches.
    """
    candidates = matched_rows(target, updates, keys).unionByName(updates)
    return keep_latest_version(
        target.unionByName(updates), keys, version_column, among=candidates
    )


def keep_latest_version(
    df: DataFrame,
    keys: Sequence[str],
    version_column: str,
    among: DataFrame | None = None,
) -> DataFrame:
    """Keep all rows with each key's latest version. Null versions count as oldest; rows with null keys are kept.

    If given, only ``among`` is used to find the latest versions, which avoids aggregating unchanged keys.
    """
    versioned = (df if among is None else among).where(isnotnull(version_column))
    latest_versions = versioned.groupBy(*keys).agg(
        F.max(version_column).alias("_latest")
    )
    is_latest = isnull("_latest") | (col(version_column) == col("_latest"))
    return (
        join_lookup(df, latest_versions, keys, "left").where(is_latest).drop("_latest")
    )
