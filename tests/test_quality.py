import pytest

from tests.support.compare import assert_same_rows, column, rows
from tillhouse.operators.frames import create_literal_df
from tillhouse.quality import checks
from tillhouse.quality.queries import duplicate_email_audit
from tillhouse.quality.suites import CLEANED_CHECKS, MART_CHECKS, VAULT_CHECKS


def test_suites_contain_72_distinct_checks():
    suites = (CLEANED_CHECKS, MART_CHECKS, VAULT_CHECKS)
    assert [
        len({(check.table, check.column, check.kind) for check in suite})
        for suite in suites
    ] == [37, 26, 9]


def test_each_check_kind_counts_and_lists_violations(spark):
    staff = [
        (1, None, "a"),
        (2, 1, "x"),
        (2, 9, "x"),
        (2, 9, None),
        (None, 2, "b"),
        (None, -3, "y"),
    ]
    tables = {
        "staff": create_literal_df(spark, staff, "id bigint, boss bigint, grade string")
    }
    suite = [
        checks.unique("staff", "id"),
        checks.not_null("staff", "id", checks.WARN),
        checks.accepted_values("staff", "grade", ["a", "b"]),
        checks.relationship("staff", "boss", "staff", "id"),
        checks.expression("staff", "id", "small", lambda value: value > 2),
    ]
    assert_same_rows(
        rows(checks.run_checks(tables, suite), "check_kind", "violations", "outcome"),
        [
            ("unique", 1, "error"),
            ("not_null", 2, "warn"),
            ("accepted_values", 2, "error"),
            ("relationship", 3, "error"),
            ("small", 0, "pass"),
        ],
    )
    assert_same_rows(
        rows(checks.violation_rows(tables, suite), "check_kind", "row_id", "bad_value"),
        [("unique", 2, "2")] * 3
        + [
            ("not_null", None, None),
            ("accepted_values", 2, "x"),
            ("relationship", 2, "9"),
        ]
        * 2
        + [("accepted_values", None, "y"), ("relationship", None, "-3")],
    )


def test_email_audit_is_sorted_by_email_then_signup_rank(spark, awkward_dir):
    audit_rows = rows(duplicate_email_audit(spark, awkward_dir), "email", "signup_rank")
    assert len(audit_rows) > 10 and audit_rows == sorted(audit_rows)
