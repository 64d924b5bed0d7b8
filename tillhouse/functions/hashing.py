"""Deterministic hashes for Data Vault keys and change detection."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, lit, md5

from tillhouse.functions import ColumnOrName

# The separator and null placeholder match those used for surrogate keys already stored in SQL warehouses.
SEPARATOR = "-"
NULL_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"


def hash_key(*values: ColumnOrName) -> Column:
    """Return the MD5 hex digest of the values concatenated as strings. Null and an empty string hash differently."""
    columns = [col(value) if isinstance(value, str) else value for value in values]
    return md5(
        concat_ws(
            SEPARATOR,
            *[
                coalesce(column.cast("string"), lit(NULL_PLACEHOLDER))
                for column in columns
            ],
        )
    )
