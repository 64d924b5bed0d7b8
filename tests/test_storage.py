from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tests.support.compare import assert_same_rows, column, rows
from tests.support.feeds import DAY_1, DAY_2, DAY_3, on, order, product
from tillhouse.operators.frames import create_literal_df
from tillhouse.operators.schemas import SchemaMismatch
from tillhouse.sources import files, scratch
from tillhouse.sources.committed import by_month
from tillhouse.sources.feeds import ORDERS, PRODUCTS
from tillhouse.streaming import runtime

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


@pytest.fixture
def dated(spark):
    return lambda *records: create_literal_df(spark, records, "id bigint, day date")


@pytest.fixture
def table(warehouse, dated):
    events = warehouse.committed("events", by_month("month", "day"))
    events.replace(dated((1, JANUARY), (2, FEBRUARY), (3, None)), day=DAY_1)
    return events


def test_upsert_moves_row_without_rewriting_other_partitions(table, warehouse, dated):
    february_files = table.read_partitions(["2024-02"]).inputFiles()
    table.upsert(dated((1, MARCH), (4, MARCH)), ["id"], day=DAY_2)
    assert_same_rows(
        rows(warehouse["events"]), [(1, MARCH), (2, FEBRUARY), (3, None), (4, MARCH)]
    )
    assert table.partitions == ["2024-02", "2024-03", "none"]
    assert table.read_partitions(["2024-02"]).inputFiles() == february_files
    assert column(warehouse.read("events", ["id"], "month = '2024-02'"), "id") == [2]


def test_upsert_into_emptied_partition_does_not_restore_stale_rows(table, dated):
    for record in [(1, JANUARY), (1, MARCH), (5, JANUARY), (5, JANUARY)]:
        table.upsert(dated(record), ["id"])
    assert_same_rows(
        rows(table.read()), [(1, MARCH), (2, FEBRUARY), (3, None), (5, JANUARY)]
    )


def test_pending_upserts_rewrite_no_files_and_last_write_wins(table, warehouse, dated):
    original_files = set(table.read().inputFiles())
    for updates in ([(1, MARCH), (1, MARCH), (4, MARCH)], [(1, FEBRUARY)]):
        table.upsert(dated(*updates), ["id"], day=DAY_2, merge_after=5)
    expected = [(1, FEBRUARY), (2, FEBRUARY), (3, None), (4, MARCH)]
    assert original_files < set(table.read().inputFiles())
    assert_same_rows(rows(warehouse["events"]), expected)
    with pytest.raises(ValueError, match="is partitioned by month"):
        warehouse.committed("events").compact()

    table.compact()
    assert table.has_day(DAY_2) and table.partitions == ["2024-02", "2024-03", "none"]
    assert_same_rows(rows(warehouse["events"]), expected)


def test_micro_batches_are_visible_immediately_and_compacted_together(
    table, warehouse, dated, monkeypatch
):
    batches = [
        [(1, FEBRUARY)],
        [(1, MARCH), (3, JANUARY)],
        [(2, JANUARY)],
        [(4, MARCH)],
    ]
    monkeypatch.setattr(runtime, "MERGE_AFTER_BATCHES", 3)
    sink = runtime.upsert_into(table, "id", version="day")
    for batch_id in (0, 1, 1):
        sink(dated(*batches[batch_id]), batch_id)
    expected = [(1, MARCH), (2, FEBRUARY), (3, JANUARY)]
    assert_same_rows(rows(warehouse["events"]), expected)
    assert table.partitions == ["2024-01", "2024-02", "none"]
    assert column(table.read_partitions(["2024-01"]), "id") == [3]

    for batch_id in (2, 2, 3):
        sink(dated(*batches[batch_id]), batch_id)
    assert_same_rows(rows(warehouse["events"]), [*expected, (4, MARCH)])
    assert table.partitions == ["2024-01", "2024-02", "2024-03"]


def test_failure_before_commit_leaves_table_unchanged(
    table, warehouse, dated, stop_before_commit
):
    stop_before_commit("events")
    with pytest.raises(RuntimeError, match="stopped"):
        table.upsert(dated((1, MARCH), (9, FEBRUARY)), ["id"], day=DAY_2)
    reopened = warehouse.committed("events", table.partitioning)
    assert reopened.has_day(DAY_1) and not reopened.has_day(DAY_2)
    assert_same_rows(rows(reopened.read()), [(1, JANUARY), (2, FEBRUARY), (3, None)])
    reopened.upsert(dated((2, MARCH)), ["id"], day=DAY_2)
    assert_same_rows(rows(reopened.read()), [(1, JANUARY), (2, MARCH), (3, None)])


def test_stale_writer_is_rejected_before_writing(table, warehouse, dated):
    warehouse.committed("events", table.partitioning).upsert(
        dated((4, JANUARY)), ["id"]
    )
    with pytest.raises(FileExistsError, match="another job"):
        table.upsert(dated((5, JANUARY)), ["id"])
    assert sorted(column(warehouse["events"], "id")) == [1, 2, 3, 4]


def test_schema_change_is_rejected_unless_table_is_replaced(table, dated):
    renamed_df = dated((7, MARCH)).withColumnRenamed("id", "key")
    with pytest.raises(SchemaMismatch, match="id is missing; key is extra"):
        table.upsert(renamed_df, ["key"])
    assert table.read().count() == 3
    table.replace(renamed_df)
    assert rows(table.read(), "key") == [(7,)]


def test_replace_returns_row_count(warehouse, dated):
    assert warehouse.replace("plain", dated((1, None), (2, None))) == 2
    assert warehouse.replace("plain", dated()) == 0
    assert list(warehouse) == ["plain"] and warehouse["plain"].count() == 0


def test_failed_write_preserves_existing_table(warehouse, dated):
    warehouse.replace("plain", dated((1, None)))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        warehouse.replace(
            "plain", warehouse["plain"].selectExpr("id div (id - 1) AS id", "day")
        )
    assert rows(warehouse["plain"]) == [(1, None)]


@pytest.mark.parametrize("moves_done", [1, 2])
def test_next_write_recovers_from_interrupted_swap(
    warehouse, dated, monkeypatch, moves_done
):
    warehouse.replace("plain", dated((1, None)))
    allowed_renames = iter([files.rename] * moves_done)
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(
            "tillhouse.sources.warehouse.rename",
            lambda *args: next(allowed_renames)(*args),
        )
        warehouse.replace("plain", dated((2, None)))
    warehouse.replace("plain", dated((3, None)))
    assert list(warehouse) == ["plain"] and rows(warehouse["plain"]) == [(3, None)]


@pytest.mark.parametrize("name", ["", ".", "..", "../other", "a/b", "_commits", "*"])
def test_rejects_unsafe_table_names(warehouse, name):
    with pytest.raises(ValueError, match="cannot be the name"):
        warehouse.path_of(name)


def test_staged_tables_use_checkpoint_dir_and_are_deleted_on_context_exit(spark, dated):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    with scratch.staged(dated((1, None))) as staged_df:
        staged_file = Path(urlparse(staged_df.inputFiles()[0]).path)
        assert staged_file.exists() and staged_file.is_relative_to(
            urlparse(checkpoint_dir).path
        )
    assert not staged_file.exists()


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_path(SimpleNamespace(sparkContext=context, conf={}), "stage")


def test_as_of_returns_feed_snapshot_for_given_day(make_feeds):
    feeds = make_feeds(
        raw_orders=[order("1", "first"), order("2", "first"), order("junk", "first")],
        order_updates=[
            *on(DAY_1, order("01", "a"), order("1", "b"), order("junk", "c")),
            *on(DAY_3, order("1", "d")),
        ],
        raw_products=[product("1")],
        product_exports=on(DAY_2, product("2")),
    )
    assert feeds.feed_days(ORDERS, PRODUCTS) == [DAY_1, DAY_2, DAY_3]
    assert sorted(column(feeds.as_of(ORDERS, DAY_2), "order_time")) == [
        "a",
        "b",
        "c",
        "first",
        "first",
    ]
    assert sorted(column(feeds.as_of(ORDERS, DAY_3), "order_time")) == [
        "c",
        "d",
        "first",
        "first",
    ]
    assert [
        column(feeds.as_of(PRODUCTS, day), "product_id") for day in (DAY_1, DAY_3)
    ] == [["1"], ["2"]]
