"""Schema validation for DataFrames before they are written."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


class SchemaMismatch(ValueError):
    """Raised when a DataFrame's schema differs from the declared or stored schema."""


def find_schema_mismatches(actual: StructType, expected: StructType) -> list[str]:
    """List missing columns, extra columns and type mismatches, ignoring column order and nullability."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    expected_types = {field.name: field.dataType.simpleString() for field in expected}
    return [
        *[f"{name} is missing" for name in expected_types if name not in actual_types],
        *[
            f"{name} is extra"
            for name in actual_types
            if name not in expected_types or actual.names.count(name) > 1
        ],
        *[
            f"{name} is {actual_types[name]}, not {dtype}"
            for name, dtype in expected_types.items()
            if actual_types.get(name, dtype) != dtype
        ],
    ]


def enforce_schema(
    df: DataFrame, expected: StructType | str, table_name: str
) -> DataFrame:
    """Validate ``df`` and return it in the expected column order, or raise :class:`SchemaMismatch`."""
    if isinstance(expected, str):
        expected = StructType.fromDDL(expected)
    if mismatches := find_schema_mismatches(df.schema, expected):
        raise SchemaMismatch(f"{table_name}: {'; '.join(mismatches)}")
    return df if df.columns == expected.names else df.select(*expected.names)
