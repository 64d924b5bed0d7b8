"""Tests for job output size, shuffle volume and per-task memory usage. All data is synthetic."""

import re
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import lit, month, spark_partition_id

from tests.support.compare import assert_same_rows, rows
from tests.support.feeds import order
from tillhouse.catalog import Tables
from tillhouse.graph import export
from tillhouse.graph.vocabulary import EntityClass
from tillhouse.metrics import slicing
from tillhouse.operators import joins
from tillhouse.operators.frames import create_literal_df
from tillhouse.profiling import relations, text
from tillhouse.quality import checks
from tillhouse.registry import named_queries
from tillhouse.segments.changes import update_segment_labels
from tillhouse.session import default_settings
from tillhouse.sources import ntriples, scratch
from tillhouse.sources.warehouse import Warehouse


@pytest.fixture
def session(spark):
    """Return a session with automatic broadcast joins disabled to mimic query plans for large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def get_normalized_plan(df):
    return re.sub(r"#\d+L?", "", df._jdf.queryExecution().executedPlan().toString())


def get_table_size_bytes(df):
    return sum(Path(urlparse(file).path).stat().st_size for file in df.inputFiles())


def test_graph_output_is_compressed_and_split_into_multiple_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ntriples, "LINES_PER_FILE", 2000, raising=False)
    lines_df = spark.range(6000, numPartitions=1).selectExpr(
        "concat('<kg:vente_', id, '> <a> <kg:Vente> .') AS line_text"
    )
    ntriples.write_lines(lines_df, str(tmp_path / "graph"))
    stored_df = ntriples.read_lines(spark, str(tmp_path / "graph"))
    assert (
        len(stored_df.inputFiles()) == 3 and get_table_size_bytes(stored_df) < 6000 * 7
    )
    assert_same_rows(rows(stored_df, "line_text"), rows(lines_df))


@pytest.mark.parametrize("words", [1, joins.FILTER_WORDS])
def test_bloom_filter_split_preserves_all_rows_even_when_saturated(
    spark, monkeypatch, words
):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    df = spark.range(2000).selectExpr("nullif(id, 0) AS id")
    keys_df = spark.range(0, 2000, 50).selectExpr("int(nullif(id, 0)) AS id")
    candidates, unmatched = map(
        rows, joins.split_by_possible_match(df, keys_df, ["id"])
    )
    assert_same_rows(candidates + unmatched, rows(df))
    assert set(rows(keys_df)) <= set(candidates) and (
        words == 1 or len(candidates) < 50
    )


def test_default_settings_preserve_user_config_and_reset_when_outer_context_exits(
    session,
):
    session.conf.set("mine", "owner")
    with default_settings(session, {"mine": "job", "open": "job"}):
        with default_settings(session, {"open": "job"}):
            assert session.conf.get("mine") == "owner"
        assert session.conf.get("open") == "job"
    assert (session.conf.get("mine"), session.conf.get("open", None)) == ("owner", None)


def test_hash_keys_are_aggregated_as_binary_without_colliding_with_other_strings(spark):
    key, orphan = "61" * 16, "ab" * 16
    unmatched_keys = [orphan, "a" * 16, key + "\n", "CD" * 16]
    hub_df, link_df = (
        create_literal_df(spark, zip(keys), "key string")
        for keys in ([key, "cd" * 16], [key, *unmatched_keys])
    )
    tables = {"hub": hub_df, "link": link_df}
    quality_checks = [checks.relationship("link", "key", "hub")]
    assert "unhex" in get_normalized_plan(checks.run_checks(tables, quality_checks))
    assert_same_rows(
        rows(checks.violation_rows(tables, quality_checks), "bad_value"),
        zip(unmatched_keys),
    )


@pytest.fixture
def spread_sales(session):
    """Return one order on four dates (cancelled on the second; the last is null) and another with a null date."""
    return session.sql("""
        SELECT order_id, date(day) AS order_day, status FROM VALUES
            (1, '2024-01-31', 'livree'), (1, '2024-02-01', 'annulee'), (1, '2024-02-02', 'livree'),
            (1, NULL, 'livree'), (2, NULL, 'livree') AS sales(order_id, day, status)
        """)


def test_orders_are_aggregated_before_exploding_by_time_grain(spread_sales):
    result_df = slicing.metrics_by_time(
        spread_sales, ["governed_orders"], ["week", "month"]
    )
    assert "order_id" not in get_normalized_plan(result_df).partition("Generate")[0]
    expected = [
        ("week", 1, 1),
        ("week", None, 2),
        ("month", 1, 1),
        ("month", 2, 1),
        ("month", None, 2),
    ]
    assert_same_rows(
        rows(result_df, "grain", month("period_start"), "governed_orders"), expected
    )


def test_orders_are_aggregated_before_exploding_by_drilldown_level(spread_sales):
    result_df = slicing.metrics_drilldown(spread_sales, ["governed_orders"])
    assert "order_id" not in get_normalized_plan(result_df).partition("Generate")[0]
    actual = rows(
        result_df.where("level_name IN ('total', 'month')"),
        "level_name",
        "month_number",
        "governed_orders",
    )
    assert_same_rows(
        actual,
        [("total", None, 2), ("month", 1, 1), ("month", 2, 1), ("month", None, 2)],
    )


def test_associations_use_single_sort_merge_join(session):
    df = session.range(60).selectExpr(
        "string(id % 3) AS a", "string(id % 3 + 5) AS b", "string(id % 2) AS c"
    )
    result_df = relations.associations({"t": df})
    assert get_normalized_plan(result_df).count("SortMergeJoin") == 1
    expected = [("a", "b", 1.0), ("a", "c", 0.0), ("b", "c", 0.0)]
    assert_same_rows(rows(result_df, "column_a", "column_b", "cramers_v"), expected)


def test_graph_export_does_not_shuffle_rows_with_unique_ids(session):
    entity = EntityClass("Thing", "id", [])
    entities_df = session.range(41, numPartitions=20).selectExpr("id % 40 AS id")
    actual = rows(
        export.distinct_triples(entities_df, entity), "subject", spark_partition_id()
    )
    assert sorted(subject for subject, _ in actual) == sorted(
        f"kg:thing_{i}" for i in range(40)
    )
    assert len({partition_id for _, partition_id in actual}) >= 20


def test_reading_stream_state_with_pending_batches_does_not_shuffle_unchanged_rows(
    session, tmp_path
):
    state_table = Warehouse(session, str(tmp_path)).state("lines")
    state_table.replace(
        session.range(40, numPartitions=2).withColumn("version", lit(0))
    )
    state_table.upsert(
        session.range(1).withColumn("version", lit(1)),
        ["id"],
        "version",
        batch=0,
        merge_after=5,
    )
    actual = rows(state_table.read(), "id", "version", spark_partition_id())
    assert_same_rows([row[:2] for row in actual], [(i, int(i == 0)) for i in range(40)])
    assert len({partition_id for _, _, partition_id in actual}) == 3


def test_segment_label_update_stages_only_required_rows_and_columns(
    shop, warehouse, monkeypatch
):
    staged_shapes, original_stage = [], scratch.stage

    def stage_spy(df):
        staged_df = original_stage(df)
        staged_shapes.append((staged_df.count(), len(staged_df.columns)))
        return staged_df

    monkeypatch.setattr(scratch, "stage", stage_spy)
    update_segment_labels(Tables(shop), warehouse)
    assert staged_shapes[0] == (3, 8)


def test_correlations_shuffle_only_on_high_cardinality_columns(session):
    df = session.range(10_002).selectExpr("id", "id div 5001 AS half")
    result_df = relations.correlations({"t": df})
    assert "hashpartitioning(id" in get_normalized_plan(
        result_df
    ) and "hashpartitioning(half" not in get_normalized_plan(result_df)
    assert rows(result_df, "pair_count", "pearson", "spearman") == [
        pytest.approx((10_002, 0.75**0.5, 0.75**0.5))
    ]


@pytest.fixture
def tallies(monkeypatch):
    """Capture the columns of DataFrames staged while the AQE advisory partition size is set to limit hash table size."""
    staged_columns, original_stage = [], scratch.stage

    def stage_spy(df):
        if df.sparkSession.conf.get(
            "spark.sql.adaptive.advisoryPartitionSizeInBytes", None
        ):
            staged_columns.extend(df.columns)
        return original_stage(df)

    monkeypatch.setattr(scratch, "stage", stage_spy)
    return staged_columns


def test_orders_per_segment_are_counted_in_small_partitions(spark, shop, tallies):
    named_queries()["segment_revenue"](spark, shop.path)
    assert "governed_orders" in tallies


def test_orders_per_product_are_counted_in_small_partitions(spark, shop, tallies):
    features_df = named_queries()["product_features"](spark, shop.path)
    assert "order_count" in tallies
    assert_same_rows(rows(features_df, "product_id", "order_count"), [(7, 2), (8, 1)])


def test_violations_are_computed_in_small_partitions(spark, tallies):
    df = spark.range(4).selectExpr("id % 3 AS id")
    violations_df = checks.violation_rows({"t": df}, [checks.unique("t", "id")])
    assert "check_kind" in tallies and rows(violations_df, "bad_value") == [
        ("0",),
        ("0",),
    ]


def peak_groups_per_task(df):
    """Execute ``df`` and return the highest mean group count per task across its hash aggregations."""

    def get_peak_groups(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return get_peak_groups(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return get_peak_groups(node.plan())
        group_counts = [
            get_peak_groups(node.children().apply(i))
            for i in range(node.children().size())
        ]
        if node.nodeName() == "HashAggregate":
            group_counts.append(
                node.metrics().apply("numOutputRows").value()
                / node.inputRDDs().head().getNumPartitions()
            )
        return max(group_counts, default=0)

    df.collect()
    return get_peak_groups(df._jdf.queryExecution().executedPlan())


def test_top_values_are_counted_in_small_partitions(spark, tallies):
    top_values_df = text.top_values(
        {"t": spark.range(4).selectExpr("string(id % 3) AS code")}, limit=1
    )
    assert "frequency" in tallies and rows(top_values_df) == [
        ("t", "code", 1, "0", 2, 0.5)
    ]


def test_vault_revenue_deduplicates_without_extra_shuffle(session, shop):
    revenue_df = named_queries()["vault_revenue_by_customer"](session, shop.path)
    assert not re.search(
        r"hashpartitioning\(link_sale_hk, [a-z]|hashpartitioning\([^)]*hash_diff",
        get_normalized_plan(revenue_df),
    )
    assert_same_rows(
        rows(revenue_df, "customer_id", "gross_revenue"), [(5, 3000), (6, 8000)]
    )
