"""Tests for the ML models. Predictions are evaluated on held-out rows."""

import math
from datetime import date

import pytest
from tests.support.compare import assert_same_rows, rows
from tests.support.feeds import product, create_raw_df
from tillhouse.catalog import open_tables
from tillhouse.cleaning.tables import clean_products
from tillhouse.learning import queries
from tillhouse.learning.categories import predict_categories
from tillhouse.learning.lapse import lapse_risk
from tillhouse.learning.rfm import rfm_clusters
from tillhouse.operators.frames import create_literal_df

FEATURES_SCHEMA = (
    "customer_id bigint, days_inactive bigint, order_count bigint, revenue bigint"
)
SALES_SCHEMA = "order_id bigint, customer_id bigint, order_day date, status string, line_amount bigint"


@pytest.fixture(scope="module")
def tables(spark, larger_sample_dir):
    return open_tables(spark, larger_sample_dir).stage("fact_sales")


def test_five_centroids_explain_most_variance_and_are_independent_of_row_order(tables):
    customers = rows(rfm_clusters(tables["customer_features"]))
    centroids = {customer[4]: customer[5:] for customer in customers}
    assert sorted(centroids) == [0, 1, 2, 3, 4]
    points = [customer[1:4] for customer in customers]
    for feature in zip(*points, strict=True):
        assert sum(feature) == pytest.approx(0, abs=1e-6) and sum(
            x * x for x in feature
        ) == pytest.approx(len(feature))
    distances = [math.dist(customer[1:4], customer[5:]) for customer in customers]
    assert distances == pytest.approx(
        [
            min(math.dist(point, centroid) for centroid in centroids.values())
            for point in points
        ]
    )
    assert sum(distance**2 for distance in distances) <= 0.4 * 3 * len(points)
    assert_same_rows(
        rows(rfm_clusters(tables["customer_features"].repartition(5))), customers
    )


def test_few_distinct_customers_produce_fewer_clusters(spark):
    valid_rows = [(1, 0, 1, -50), (1, 0, 1, -50), (2, 0, 1, 0), (3, 9, 1, 0)]
    excluded_rows = [(-1, 5, 5, 5), (4, None, 1, 1), (5, 1, 1, None)]
    clustered_df = rfm_clusters(
        create_literal_df(spark, valid_rows + excluded_rows, FEATURES_SCHEMA)
    )
    assert_same_rows(
        rows(clustered_df, "customer_id", "cluster_id", "monetary"),
        [(1, 0, 0.0), (2, 0, 0.0), (3, 1, 0.0)],
    )


def test_lapse_risk_is_constant_for_single_class_training_data(spark):
    old_day = date(2022, 1, 1)
    new_day = date(2024, 1, 1)
    sales = [
        (1, 1, old_day, "livree", 5),
        (2, 5, old_day, "livree", None),
        (3, 5, new_day, "livree", 5),
        (4, 1, new_day, "annulee", 5),
    ]
    scored_df = lapse_risk(create_literal_df(spark, sales, SALES_SCHEMA))
    assert_same_rows(rows(scored_df), [(1, False, True, 1.0), (5, True, False, 1.0)])


def test_category_model_uses_only_product_name_and_never_trains_on_held_out_rows(spark):
    cases = [
        ("1", "Stylo bleu", "Papeterie", "Papeterie"),
        ("2", "Cahier", "Papeterie", "Papeterie"),
        ("junk", "Ballon bleu", "Sport", "Sport"),
        ("4", "BALLON rouge", "nan", "Sport"),
        ("5", "Casque", "Moto", "Papeterie"),
        ("6", None, "", "Papeterie"),
    ]
    raw_df = create_raw_df(
        spark,
        "raw_products",
        [product(key, name=name, category=label) for key, name, label, _ in cases],
    )
    predictions = rows(
        predict_categories(clean_products(raw_df)),
        "product_name",
        "held_out",
        "predicted_category",
    )
    assert_same_rows(
        predictions, [(name, key == "5", expected) for key, name, _, expected in cases]
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.customer_rfm_clusters,
        queries.customer_lapse_risk,
        queries.predict_product_category,
    ],
)
def test_models_handle_edge_case_and_empty_feeds(spark, awkward_dir, empty_dir, query):
    predictions = [row[-1] for row in rows(query(spark, awkward_dir))]
    assert predictions and None not in predictions
    assert rows(query(spark, empty_dir)) == []
