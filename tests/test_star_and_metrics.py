from datetime import date

import pytest

from tests.support.compare import assert_same_rows, column, rows
from tests.support.feeds import line, order
from tests.support.shop import AWA, PEN
from tillhouse.catalog import Tables, open_tables
from tillhouse.metrics.reports import revenue_ranking
from tillhouse.metrics.slicing import query_metrics
from tillhouse.operators.frames import create_literal_df
from tillhouse.segments.rules import (
    CUSTOMER_RULES,
    PRODUCT_RULES,
    Condition,
    Rule,
    RuleSet,
    classify,
)
from tillhouse.star.dimensions import dim_calendar


def test_fact_sales_computes_amounts_and_maps_missing_customers_to_unknown_member(
    make_feeds,
):
    feeds = make_feeds(
        raw_customers=[AWA],
        raw_products=[PEN],
        raw_orders=[order("10", "2024-03-01"), order("20", "2024-03-02", "999")],
        raw_order_lines=[
            line("1", "10", "3"),
            line("2", "20"),
            line("3", "99"),
            line("4", "10", product_id="99"),
        ],
    )
    sales = rows(
        Tables(feeds)["fact_sales"],
        "line_id",
        "customer_id",
        "line_amount",
        "line_cost",
        "line_margin",
    )
    assert_same_rows(sales, [(1, 5, 3000, 1800, 1200), (2, -1, 1000, 600, 400)])


def test_calendar_includes_start_and_end_dates(spark):
    assert dim_calendar(spark).count() == 1461
    assert rows(dim_calendar(spark, date(2024, 8, 31), date(2024, 9, 2))) == [
        (date(2024, 8, 31), 2024, 8, "Août", "2024-08", 6, "Samedi", True),
        (date(2024, 9, 1), 2024, 9, "Septembre", "2024-09", 7, "Dimanche", True),
        (date(2024, 9, 2), 2024, 9, "Septembre", "2024-09", 1, "Lundi", False),
    ]
    with pytest.raises(ValueError, match="before it starts"):
        dim_calendar(spark, date(2024, 1, 2), date(2024, 1, 1))


@pytest.mark.parametrize(
    ("metrics", "by", "where", "expected"),
    [
        (
            ["gross_revenue", "governed_revenue", "average_order_value"],
            [],
            {},
            [(11000, 9000, 4500.0)],
        ),
        (
            ["governed_orders"],
            ["product.category"],
            {},
            [("Papeterie", 2), ("Sport", 1)],
        ),
        (["governed_orders"], [], {"product.status": "actif"}, [(2,)]),
        (["governed_revenue"], ["status"], {}, [("livree", 9000)]),
        (
            ["line_count", "governed_orders"],
            ["status"],
            {},
            [("livree", 3, 2), ("annulee", 1, 0)],
        ),
        (
            ["order_count"],
            ["period.quarter"],
            {"customer.country": ["Sénégal", "Mali"]},
            [(date(2024, 1, 1), 2)],
        ),
        (
            ["governed_margin"],
            ["calendar.day_name"],
            {"quantity": lambda units: units > 1},
            [("Lundi", 1200)],
        ),
        (
            ["total_quantity"],
            ["customer_features.order_count"],
            {"product_features.margin_pct": 40.0},
            [(1, 6)],
        ),
        (
            ["governed_revenue"],
            [],
            {"product_segment.label": "ProduitMargeFaible"},
            [(5000,)],
        ),
    ],
)
def test_metrics_can_be_sliced_and_filtered_by_any_attribute(
    shop, metrics, by, where, expected
):
    assert_same_rows(rows(query_metrics(Tables(shop), metrics, by, where)), expected)


def test_attributes_get_dimension_prefix_only_on_name_collision(shop):
    result = query_metrics(
        Tables(shop), ["line_count"], ["status", "product.status", "product.category"]
    )
    assert result.columns == ["status", "product__status", "category", "line_count"]


@pytest.mark.parametrize(
    "request_",
    [{"metrics": ["profit"]}, {"by": ["store.city"]}, {"by": ["period.decade"]}],
)
def test_unknown_names_raise_error_listing_valid_choices(shop, request_):
    with pytest.raises(ValueError, match="choose from"):
        query_metrics(Tables(shop), **request_)


def test_rankings_are_sorted_by_revenue_descending(spark, sample_dir):
    ranks = column(
        revenue_ranking(open_tables(spark, sample_dir), "product.product_name"),
        "revenue_rank",
    )
    assert len(ranks) > 10 and ranks == sorted(ranks)


def test_customer_classification_at_thresholds(spark):
    cases = [
        (-1, 900_000, 9, 0, 900, "ClientNonIdentifie"),
        (1, 500_000, 8, 400, 900, "ClientVIP"),
        (2, 300_000, 3, 366, 900, "ClientARisque"),
        (3, 300_000, 3, 365, 900, "ClientStandard"),
        (4, 1, 2, 0, 180, "NouveauClient"),
        (5, 1, 2, 0, None, "ClientStandard"),
    ]
    schema = "customer_id long, revenue long, order_count long, days_inactive long, tenure_days long"
    assert (
        rows(
            classify(
                create_literal_df(spark, [case[:-1] for case in cases], schema),
                CUSTOMER_RULES,
            )
        )
        == cases
    )


def test_product_classification_at_thresholds_and_with_custom_rules(spark):
    records = [(15_000_000, 45.0), (14_999_999, 45.0), (1, 35.0), (1, 34.9), (0, 0.0)]
    products = create_literal_df(spark, records, "revenue long, margin_pct double")
    expected = [
        "ProduitStar",
        "ProduitStandard",
        "ProduitStandard",
        "ProduitMargeFaible",
        "ProduitMargeFaible",
    ]
    assert column(classify(products, PRODUCT_RULES), "label") == expected
    custom_rules = RuleSet(
        [Rule("Unsold", [Condition("revenue", "=", 0)]), *PRODUCT_RULES.rules], "Other"
    )
    assert column(classify(products, custom_rules), "label")[2:] == [
        "Other",
        "ProduitMargeFaible",
        "Unsold",
    ]
