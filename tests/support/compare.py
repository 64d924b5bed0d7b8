"""Helpers for collecting DataFrames as tuples and comparing rows regardless of order."""

import math
from collections import Counter
from datetime import UTC, datetime


def rows(frame, *columns):
    """Collect rows as tuples, converting timestamps to naive UTC regardless of the system time zone."""
    table = (frame.select(*columns) if columns else frame).toArrow()
    values = [
        [_to_naive_utc(value) for value in column.to_pylist()]
        for column in table.columns
    ]
    return list(zip(*values, strict=True))


def column(frame, name):
    return [value for (value,) in rows(frame, name)]


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, including duplicate counts, with a small tolerance for floats."""
    actual, expected = Counter(map(tuple, actual)), Counter(map(tuple, expected))
    extra, missing = (
        sorted(diff.elements(), key=_row_sort_key)
        for diff in (actual - expected, expected - actual)
    )
    assert len(extra) == len(
        missing
    ), f"{len(extra)} unexpected: {extra[:5]}\n{len(missing)} lacking: {missing[:5]}"
    for actual_row, expected_row in zip(extra, missing, strict=True):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"found {actual_row}\nwanted {expected_row}"


def _to_naive_utc(value):
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime)
        else value
    )


def _row_sort_key(row):
    floats = [value for value in row if isinstance(value, float)]
    return repr([value for value in row if not isinstance(value, float)]), floats


def _is_close(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-8, abs_tol=1e-8)
    return found == wanted
