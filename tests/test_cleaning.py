"""Unit tests for the cleaning rules. All customers and addresses are synthetic."""

from datetime import datetime

import pytest

from tests.support.compare import assert_same_rows, column, rows
from tests.support.feeds import customer, order, payment, create_raw_df
from tillhouse.cleaning.identity import identity_clusters, identity_crosswalk
from tillhouse.cleaning.tables import clean_customers, clean_orders, clean_payments


def test_order_times_and_statuses_are_normalized(spark):
    orders = [
        order("1", "2024-01-25 15:30:00"),
        order("2", "17/05/2023 09:15", status="LIVREE"),
        order("3", "04-18-2024", status="annulee"),
        order("4", "25 janvier 2024", status="expediee"),
        order("5", "nan", status="nan"),
    ]
    cleaned_df = clean_orders(create_raw_df(spark, "raw_orders", orders))
    assert rows(
        cleaned_df, "order_time", "is_missing_order_time", "status", "is_missing_status"
    ) == [
        (datetime(2024, 1, 25, 15, 30), False, "livree", False),
        (datetime(2023, 5, 17, 9, 15), False, "livree", False),
        (datetime(2024, 4, 18), False, "annulee", False),
        (None, False, "expediee", False),
        (None, True, "nan", True),
    ]


def test_only_repeated_successful_payments_are_flagged_as_duplicates(spark):
    payments = [
        payment("1", "100"),
        payment("2", "100"),
        payment("3", "200", status="echoue", method="carte_bancaire"),
        payment("4", "200", method="Mobile Money"),
    ]
    cleaned_df = clean_payments(create_raw_df(spark, "raw_payments", payments))
    assert_same_rows(
        rows(cleaned_df, "payment_id", "is_success", "is_duplicate", "payment_method"),
        [
            (1, 1, 0, "mobile_money"),
            (2, 1, 1, "mobile_money"),
            (3, 0, 0, "carte_bancaire"),
            (4, 1, 0, "mobile_money"),
        ],
    )


def test_duplicate_detection_includes_successful_payments_with_missing_id(spark):
    cleaned_df = clean_payments(
        create_raw_df(spark, "raw_payments", [payment("", "100"), payment("2", "100")])
    )
    assert rows(cleaned_df, "payment_id", "is_first_success", "is_duplicate") == [
        (2, 0, 1)
    ]


def test_raw_text_breaks_ties_between_payments_with_equal_parsed_values(spark):
    payments = [payment("1", "100", amount="junk"), payment("1", "100", amount="")]
    cleaned_df = clean_payments(create_raw_df(spark, "raw_payments", payments))
    assert_same_rows(
        rows(cleaned_df, "is_missing_amount", "is_first_success"),
        [(True, 1), (False, 0)],
    )


@pytest.mark.parametrize(
    ("second_signup", "survivor"),
    [("2023-12-31", 2), ("2024-01-01 00:00:01", 1), ("02/01/2024", 1), ("hier", 2)],
    ids=["earlier day", "same day", "later day", "unreadable day"],
)
def test_customer_deduplication_keeps_earliest_signup_date_then_lowest_id(
    spark, second_signup, survivor
):
    customers = [
        customer("1", "a@shop.example", "2024-01-01 09:00:00"),
        customer("2", " A@Shop.example", second_signup),
    ]
    raw_df = create_raw_df(spark, "raw_customers", customers)
    assert column(clean_customers(raw_df), "customer_id") == [survivor]
    assert_same_rows(rows(identity_crosswalk(raw_df)), [(1, survivor), (2, survivor)])


def test_customers_with_missing_emails_are_merged_unless_disabled(spark):
    raw_df = create_raw_df(
        spark,
        "raw_customers",
        [customer("1", ""), customer("2", " "), customer("3"), customer("4")],
    )
    assert sorted(column(clean_customers(raw_df), "customer_id")) == [1, 3]
    assert_same_rows(rows(identity_crosswalk(raw_df)), [(1, 1), (2, 1)])
    assert sorted(
        column(clean_customers(raw_df, merge_missing_emails=False), "customer_id")
    ) == [1, 2, 3, 4]
    assert_same_rows(
        rows(identity_crosswalk(raw_df, merge_missing_emails=False)),
        [(n, n) for n in (1, 2, 3, 4)],
    )


def test_identity_clusters_are_transitive_and_never_match_email_to_phone(spark):
    customers = [
        customer("3", "a@shop.example", phone="+999 01"),
        customer("2", "b@shop.example", phone="99901"),
        customer("4", "B@shop.example", phone="none"),
        customer("5", "99901", phone="none"),
        customer("6", "nan"),
        customer("7", "nan", phone="99902"),
        customer("junk", "a@shop.example", phone="99902"),
    ]
    clusters_df = identity_clusters(create_raw_df(spark, "raw_customers", customers))
    assert_same_rows(
        rows(clusters_df),
        [(2, 2, 3), (3, 2, 3), (4, 2, 3), (5, 5, 1), (6, 6, 1), (7, 7, 1)],
    )
