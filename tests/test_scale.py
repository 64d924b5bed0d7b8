"""Scalability tests that use kilobyte-sized thresholds to reproduce cluster behavior on small data."""

import re
from functools import partial

import pytest
from pyspark.sql.functions import col, input_file_name, when

from tests.support.compare import column, rows
from tests.support.feeds import DAY_1
from tillhouse.catalog import MODELS, Tables, open_tables
from tillhouse.graph import queries as graph_queries
from tillhouse.graph.paths import SequencePath, RepeatPath, follow_path
from tillhouse.graph.patterns import match_patterns
from tillhouse.metrics.slicing import query_metrics
from tillhouse.operators import paths
from tillhouse.operators.frames import create_literal_df
from tillhouse.operators.ranking import with_rank
from tillhouse.quality.audits import duplicate_email_audit
from tillhouse.sources import scratch
from tillhouse.sources.feeds import FEEDS, FeedFolder
from tillhouse.sources.ntriples import TRIPLE_SCHEMA
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.lookups import OrderLookup
from tillhouse.streaming.payments import SaltCounts, match_order_payments
from tillhouse.streaming.replay import replay_by_day
from tillhouse.streaming.runtime import streaming_session

ROW_COUNT = 30_000
CLUSTER_LIKE_CONF = {
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
}


@pytest.fixture(scope="module")
def hot(spark, empty_dir):
    """Generate skewed feeds: one email, customer, product and order each account for a third of referencing rows."""
    session = spark.newSession()
    for key, value in CLUSTER_LIKE_CONF.items():
        session.conf.set(key, value)
    tables = Tables(FeedFolder(session, empty_dir))
    row_id = col("id")
    for feed in FEEDS:
        values = [
            when(row_id % 3 == index % 3, 7).otherwise(row_id)
            for index in range(1, len(feed.columns))
        ]
        df = session.range(ROW_COUNT, numPartitions=12).select(
            *[value.cast("string") for value in (row_id, *values)]
        )
        tables[feed.raw_table] = df.toDF(*feed.columns)
    return tables


def get_explain_output(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def ranked_lines(tables):
    return with_rank(tables["clean_order_lines"], "line_id", "rank", keys=["order_id"])


def graph_matches(tables):
    edges = tables["raw_order_lines"].selectExpr(
        "line_id AS subject", "order_id AS object_value", "true AS is_iri"
    )
    triples = edges.selectExpr(
        "*", "'next' AS predicate", "string(NULL) AS datatype", "string(NULL) AS lang"
    )
    return match_patterns(triples, [("?a", "next", "?b"), ("?b", "next", "?c")])


def test_skewed_joins_are_split_even_when_followed_by_aggregation(hot, capsys):
    metrics = query_metrics(hot)
    metrics.collect()
    final_plan = get_explain_output(metrics, capsys).partition("== Initial Plan ==")[0]
    assert final_plan.count("SortMergeJoin(skew=true)") == 4


def test_slicing_from_feeds_shuffles_order_lines_only_by_product_and_order(hot, capsys):
    by = ["customer.country", "product.category", "calendar.year_number"]
    plan = get_explain_output(
        query_metrics(hot, by=by, where={"product.status": "7"}, from_feeds=True),
        capsys,
    )
    exchanges = re.findall(
        r"Exchange\nInput \[\d+\]: (.*)\nArguments: hashpartitioning\((\w+)", plan
    )
    line_shuffle_keys = [
        key for columns, key in exchanges if re.search("quantity|line_amount", columns)
    ]
    assert line_shuffle_keys == ["product_id", "order_id"]
    assert len(re.findall(r"\) BroadcastExchange", plan)) == 1


@pytest.mark.parametrize(
    "question",
    ["match_graph_patterns", "cross_segment_purchases", "match_optional_patterns"],
)
def test_graph_query_scans_graph_once(hot, sample_dir, monkeypatch, capsys, question):
    plans = []

    def stage(df, **options):
        plans.append(get_explain_output(df, capsys))
        return scratch.stage(df, **options)

    monkeypatch.setattr("tillhouse.graph.patterns.stage", stage)
    plans.append(
        get_explain_output(
            getattr(graph_queries, question)(hot.feeds.spark, sample_dir), capsys
        )
    )
    assert "".join(plans).count("graph_lines.parquet") == 1


def test_follow_path_stages_only_paths_from_reachable_nodes(spark, monkeypatch):
    staged_row_counts = []

    def stage_and_measure(df, aggregate):
        staged_df, value = scratch.stage_and_measure(df, aggregate)
        staged_row_counts.append(staged_df.count())
        return staged_df, value

    monkeypatch.setattr(paths, "stage_and_measure", stage_and_measure)
    unreachable_edges = [
        edge
        for n in range(200)
        for edge in [(f"in{n}", "same", "hub"), ("hub", "same", f"out{n}")]
    ]
    edges = [("sale", "to", "a"), ("a", "same", "b"), *unreachable_edges]
    triples = create_literal_df(
        spark, [(*edge, True, None, None) for edge in edges], TRIPLE_SCHEMA
    )
    assert sorted(
        rows(follow_path(triples, SequencePath(["to", RepeatPath("same")])))
    ) == [("sale", "a", 1), ("sale", "b", 2)]
    assert max(staged_row_counts) == 1


def test_micro_batch_does_not_parse_shuffle_or_sort_orders(hot, shop, tmp_path, capsys):
    session = streaming_session(hot.feeds.spark)
    warehouse = Warehouse(session, str(tmp_path))
    feeds = FeedFolder(session, shop.path)
    batch_df = session.range(50).withColumnRenamed("id", "order_id")
    OrderLookup(warehouse, "job").join(batch_df, feeds, None)
    after_restart_df = OrderLookup(warehouse, "job").join(batch_df, feeds, None)
    plan = get_explain_output(after_restart_df, capsys)
    assert "raw_orders" not in plan and re.findall(r"\) (Exchange|Sort)\n", plan) == [
        "Exchange",
        "Sort",
    ]
    assert sorted(column(after_restart_df.where("has_order"), "order_id")) == [
        10,
        20,
        30,
    ]


@pytest.mark.parametrize("many", ["orders", "attempts"])
def test_stream_join_salts_hot_order_key_on_either_side(spark, warehouse, many):
    def create_feed_df(side, *exprs):
        return spark.range(2000 if side == many else 1).selectExpr(
            *exprs, f"DATE '{DAY_1}' AS feed_date"
        )

    orders = create_feed_df(
        "orders",
        "'7' order_id",
        "'' customer_id",
        "'' order_time",
        "'' status",
        "string(id) channel",
    )
    blank_columns = ["'' amount", "'' payment_method", "'' payment_status"]
    attempts = create_feed_df(
        "attempts", "string(id) payment_id", "'7' order_id", *blank_columns
    )
    job = partial(match_order_payments, warehouse=warehouse, salts=SaltCounts(12, 12))
    replay_by_day(streaming_session(spark, 6), [orders, attempts], [DAY_1], job)
    rows_per_task = column(
        warehouse["order_payments"].groupBy(input_file_name()).count(), "count"
    )
    assert sum(rows_per_task) == 2000 and max(rows_per_task) < 1000


def test_table_plans_avoid_python_udfs_cross_joins_and_single_partitions(
    spark, sample_dir, capsys
):
    tables = open_tables(spark, sample_dir)
    for name in MODELS:
        assert not re.search(
            "Python|Cartesian|NestedLoopJoin|SinglePartition",
            get_explain_output(tables[name], capsys),
        ), name


def test_scans_use_column_pruning_and_predicate_pushdown(
    spark, sample_dir, warehouse, capsys
):
    tables = open_tables(spark, sample_dir)
    plan = get_explain_output(query_metrics(tables, ["governed_revenue"]), capsys)
    assert (
        "ReadSchema: struct<order_id:string,customer_id:string,status:string>" in plan
    )
    assert "ReadSchema: struct<product_id:string,unit_price:string>" in plan

    warehouse.replace("dim_product", tables["dim_product"])
    active_df = warehouse.read("dim_product", ["status"], "status = 'actif'")
    assert "EqualTo(status,actif)" in get_explain_output(active_df, capsys) and set(
        column(active_df, "status")
    ) == {"actif"}
