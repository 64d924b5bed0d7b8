"""Declarative data quality checks.

Regardless of the number of checks, each table is scanned once and all checks share one aggregation. Each
check emits its candidate values, which are counted per check and value. Hot values are pre-aggregated
before the shuffle, and every kind of check derives its violations from the resulting counts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lower,
    unhex,
    when,
)

from tillhouse.functions.numbers import zero_if_null
from tillhouse.operators.frames import create_literal_df, union_all
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.tallies import partial_counts
from tillhouse.sources.scratch import stage_aggregation

PASS, WARN, ERROR = "pass", "warn", "error"
RESULT_SCHEMA = "table_name string, column_name string, check_kind string, violations bigint, outcome string"

_CHECK_KEY_COLUMNS = ["table_name", "column_name", "check_kind"]
_VALUE_KEY_COLUMNS = ["check", "number", "text", "digest"]
_DIGEST_PATTERN = r"^[0-9a-f]{32}\z"


@dataclass(frozen=True)
class Check:
    """A data quality rule for one column. Use the factory functions below to create one.

    Rows matching ``suspect`` are violations, unless their value occurs in the ``parent`` column or in no
    more than ``allowed_rows`` rows. Violations are counted per row, or per distinct value if ``per_value`` is set.
    If ``query`` is set, it is called with the tables in ``reads`` and the rows it returns are counted instead.
    """

    table: str
    column: str
    kind: str
    severity: str = ERROR
    suspect: Callable[[Column], Column] = isnotnull
    parent: tuple[str, str] | None = None
    allowed_rows: int = 0
    per_value: bool = False
    query: Callable[..., DataFrame] | None = None
    reads: Sequence[str] = ()

    @property
    def tables(self) -> set[str]:
        return {self.table, *self.reads, *(self.parent or ())[:1]}


def unique(table: str, column: str, severity: str = ERROR) -> Check:
    """Create a check that counts the non-null values that occur more than once."""
    return Check(table, column, "unique", severity, allowed_rows=1, per_value=True)


def not_null(table: str, column: str, severity: str = ERROR) -> Check:
    return Check(table, column, "not_null", severity, isnull)


def accepted_values(
    table: str, column: str, values: Sequence, severity: str = ERROR
) -> Check:
    """Create a check that counts the distinct non-null values not in ``values``."""
    return Check(
        table,
        column,
        "accepted_values",
        severity,
        lambda value: ~value.isin(*values),
        per_value=True,
    )


def relationship(
    table: str,
    column: str,
    parent_table: str,
    parent_column: str | None = None,
    severity: str = ERROR,
) -> Check:
    """Create a foreign key check that counts the rows whose non-null value has no match in the parent table.

    ``parent_column`` defaults to ``column``.
    """
    return Check(
        table,
        column,
        "relationship",
        severity,
        parent=(parent_table, parent_column or column),
    )


def expression(
    table: str,
    column: str,
    kind: str,
    is_violation: Callable[[Column], Column],
    severity: str = ERROR,
) -> Check:
    """Create a check that counts the rows whose value satisfies ``is_violation``."""
    return Check(table, column, kind, severity, is_violation)


def run_checks(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with its violation count and outcome: ``pass``, or its severity if it fails."""
    violation_count = F.sum(when(col("per_value"), 1).otherwise(col("rows")))
    counts = (
        _violating_values(tables, checks)
        .groupBy("check")
        .agg(violation_count.alias("violations"))
    )
    return (
        _build_check_metadata(tables, checks)
        .join(counts, "check", "left")
        .select(
            *_CHECK_KEY_COLUMNS,
            zero_if_null("violations").alias("violations"),
            when(col("violations") > 0, col("severity"))
            .otherwise(PASS)
            .alias("outcome"),
        )
    )


def violation_rows(
    tables: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Return one row per check and violating row; ``row_id`` is the first column of the checked table.

    Checks with a custom query do not identify individual rows and are skipped.
    """
    checks = [check for check in checks if not check.query]
    candidates = _extract_check_values(tables, checks, with_row_ids=True).where(
        ~col("is_parent")
    )
    # Stage the violating values so Spark knows their size: if they are few, the candidates need no shuffle.
    violations = join_lookup(
        candidates,
        stage_aggregation(_violating_values(tables, checks)),
        _VALUE_KEY_COLUMNS,
        nulls_match=True,
    )
    bad_value = coalesce(col("number").cast("string"), "text", lower(F.hex("digest")))
    return violations.select(
        *_CHECK_KEY_COLUMNS, "row_id", bad_value.alias("bad_value")
    )


def _build_check_metadata(
    tables: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    if not checks:
        raise ValueError("at least one check is needed")
    return create_literal_df(
        tables[checks[0].table].sparkSession,
        [
            (
                index,
                check.table,
                check.column,
                check.kind,
                check.severity,
                check.allowed_rows,
                check.per_value,
            )
            for index, check in enumerate(checks)
        ],
        "check int, table_name string, column_name string, check_kind string, severity string,"
        " allowed_rows bigint, per_value boolean",
    )


def _violating_values(
    tables: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    check_metadata = _build_check_metadata(tables, checks)
    return (
        partial_counts(
            _extract_check_values(tables, checks), _VALUE_KEY_COLUMNS, "rows"
        )
        .groupBy(*_VALUE_KEY_COLUMNS)
        .agg(F.sum("rows").alias("rows"), bool_or("is_parent").alias("has_parent"))
        # The metadata has one row per check, so it is safe to broadcast.
        .join(broadcast(check_metadata), "check")
        .where(~col("has_parent") & (col("rows") > col("allowed_rows")))
    )


def _extract_check_values(
    tables: Mapping[str, DataFrame], checks: Sequence[Check], with_row_ids: bool = False
) -> DataFrame:
    """Return rows of ``check``, ``is_parent`` and the value as ``number``, ``text`` or hex-decoded ``digest``."""
    exprs_by_table = defaultdict(list)
    query_results = []
    for index, check in enumerate(checks):
        if check.query:
            violations = check.query(*[tables[name] for name in check.reads])
            query_results.append(
                violations.select(_check_value_struct(index).alias("mark"))
            )
            continue
        column_refs = [(check.table, check.column), *filter(None, [check.parent])]
        value_field = (
            "number"
            if all(
                (column, "bigint") in tables[table].dtypes
                for table, column in column_refs
            )
            else "text"
        )
        for position, (table, column) in enumerate(column_refs):
            value_struct = _check_value_struct(
                index, **{value_field: f"`{column}`"}, is_parent=position > 0
            )
            exprs_by_table[table].append(
                when(check.suspect(col(column)), value_struct).alias(str(index))
            )

    def unpivot(table: str) -> DataFrame:
        id_columns = (
            [col(tables[table].columns[0]).alias("row_id")] if with_row_ids else []
        )
        return (
            tables[table]
            .unpivot(id_columns, exprs_by_table[table], "name", "mark")
            .drop("name")
        )

    check_values = (
        union_all([*map(unpivot, exprs_by_table), *query_results])
        .where(isnotnull("mark"))
        .select("*", "mark.*")
        .drop("mark")
    )
    with_digests = check_values.withColumn(
        "digest", when(col("text").rlike(_DIGEST_PATTERN), unhex("text"))
    )
    return with_digests.withColumn("text", when(isnull("digest"), col("text")))


def _check_value_struct(
    check_index: int, number: str = "NULL", text: str = "NULL", is_parent: bool = False
) -> Column:
    """Build the struct for one checked value. IDs stay numeric, which is far cheaper to aggregate than strings."""
    value_fields = f"bigint({number}) AS number, string({text}) AS text"
    return expr(
        f"struct({check_index} AS `check`, {value_fields}, {is_parent} AS is_parent)"
    )
