"""Generic builders for hubs (business keys), links (relationships) and satellites (descriptive attributes)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from tillhouse.functions import ColumnOrName
from tillhouse.functions.hashing import hash_key


def hub(df: DataFrame, hash_key_name: str, business_key: Column) -> DataFrame:
    """Build a hub with one row per business key, deduplicating before hashing so only IDs are shuffled."""
    keys = df.select(business_key.alias("business_key")).distinct()
    return keys.select(hash_key("business_key").alias(hash_key_name), "business_key")


def link(
    df: DataFrame,
    hash_key_name: str,
    key_columns: Sequence[str],
    hubs: Mapping[str, str],
    distinct: bool = False,
) -> DataFrame:
    """Build a link keyed by the hash of ``key_columns``.

    ``hubs`` maps each referenced hub's hash key name to its business key column.
    If ``distinct`` is true, deduplicate before hashing, while the rows are still narrow.
    """
    if distinct:
        df = df.select(*dict.fromkeys([*key_columns, *hubs.values()])).distinct()
    hub_keys = [hash_key(column).alias(name) for name, column in hubs.items()]
    return df.select(
        hash_key(*key_columns).alias(hash_key_name), *hub_keys, *key_columns
    )


def build_satellite(
    df: DataFrame,
    hash_key_name: str,
    parent_key: str,
    attributes: Sequence[str],
    hash_diff_columns: Sequence[ColumnOrName] = (),
    distinct: bool = False,
) -> DataFrame:
    """Build a satellite holding the ``attributes`` of a parent hub or link.

    The hash diff covers ``hash_diff_columns``, defaulting to ``attributes``.
    If ``distinct`` is true, deduplicate before hashing; ``hash_diff_columns`` must then be column names.
    """
    if distinct:
        df = df.select(
            *dict.fromkeys([parent_key, *attributes, *hash_diff_columns])
        ).distinct()
    hash_diff = hash_key(*(hash_diff_columns or attributes))
    return df.select(
        hash_key(parent_key).alias(hash_key_name),
        *attributes,
        hash_diff.alias("hash_diff"),
    )


def add_load_metadata(
    df: DataFrame, load_time: datetime, record_source: str
) -> DataFrame:
    """Add the ``load_date`` and ``record_source`` audit columns."""
    return df.withColumns(
        {"load_date": lit(load_time), "record_source": lit(record_source)}
    )
