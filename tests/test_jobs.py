"""Tests for batch job behavior: recovery, late-arriving data, logging and failure handling."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import month
from tests.support.compare import assert_same_rows, column, rows
from tests.support.feeds import DAY_1, line, on, order, product
from tests.support.shop import CLEAN_SHOP_TABLES
from tillhouse.catalog import Tables
from tillhouse.operators.schemas import SchemaMismatch
from tillhouse.plans.loads import BY_ORDER_MONTH, PAYMENT_ATTEMPTS, SALES, load_fact
from tillhouse.segments import changes
from tillhouse.sources.committed import CommittedTable


def test_late_rows_require_full_refresh_and_moved_lines_are_not_duplicated(
    make_feeds, warehouse
):
    orders = on(
        DAY_1,
        order("40", "2024-03-09"),
        order("50", "2024-03-05"),
        order("10", "2024-03-08"),
    )
    lines = on(DAY_1, line("5", "40"), line("6", "50"))
    feeds = make_feeds(
        **CLEAN_SHOP_TABLES | {"order_updates": orders, "line_updates": lines}
    )
    for day in (None, DAY_1, DAY_1):
        load_fact(SALES, Tables(feeds, day), warehouse)
    months = rows(warehouse["fact_sales"], "line_id", month("order_day"))
    assert_same_rows(months, [(1, 3), (2, 3), (3, 3), (4, 2), (5, 3)])
    load_fact(SALES, Tables(feeds, DAY_1), warehouse, full_refresh=True)
    assert sorted(column(warehouse["fact_sales"], "line_id")) == [1, 2, 3, 4, 5, 6]


def test_payments_are_filtered_to_recent_orders_before_flagging_retries(
    shop, warehouse, monkeypatch
):
    upserted_dfs = []
    load_fact(PAYMENT_ATTEMPTS, Tables(shop), warehouse)
    monkeypatch.setattr(
        CommittedTable,
        "upsert",
        lambda table, df, keys, **options: upserted_dfs.append(df),
    )
    load_fact(PAYMENT_ATTEMPTS, Tables(shop, DAY_1), warehouse)
    above_window, window, below_window = (
        upserted_dfs[0]
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .rpartition("Window [")
    )
    assert window and "LeftSemi" in below_window and "LeftSemi" not in above_window


def test_load_rejects_target_table_with_mismatched_schema(shop, warehouse):
    warehouse.committed("fact_sales", BY_ORDER_MONTH).replace(
        Tables(shop)["fact_sales"].drop("line_cost")
    )
    original_files = warehouse["fact_sales"].inputFiles()
    with pytest.raises(SchemaMismatch, match="line_cost is extra"):
        load_fact(SALES, Tables(shop, DAY_1), warehouse)
    assert warehouse["fact_sales"].inputFiles() == original_files


def test_segment_change_is_recorded_once_after_interrupted_run(
    make_feeds, warehouse, stop_before_commit
):
    feeds = make_feeds(
        raw_products=[product("1")], product_exports=on(DAY_1, product("2"))
    )
    changes.update_segment_labels(Tables(feeds), warehouse)
    stop_before_commit(changes.SEGMENT_LABELS)
    with pytest.raises(RuntimeError, match="stopped"):
        changes.catch_up_segments(feeds, warehouse)
    changes.update_segment_labels(Tables(feeds, DAY_1), warehouse)
    expected = [
        (DAY_1, "Produit", 1, "ProduitMargeFaible", None),
        (DAY_1, "Produit", 2, None, "ProduitMargeFaible"),
    ]
    assert_same_rows(rows(changes.catch_up_segments(feeds, warehouse)), expected)
