"""Tests for out-of-order data, micro-batch boundaries and restarts in the streaming jobs. All data is synthetic."""

from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.compare import assert_same_rows, rows
from tests.support.feeds import (
    DAY_1,
    DAY_2,
    DAY_3,
    customer,
    line,
    on,
    order,
    payment,
    create_raw_df,
)
from tillhouse.catalog import Tables
from tillhouse.sources.files import Journal
from tillhouse.streaming.customers import maintain_survivors
from tillhouse.streaming.orders import maintain_orders
from tillhouse.streaming.payments import (
    SaltCounts,
    maintain_double_charges,
    match_order_payments,
)
from tillhouse.streaming.revenue import (
    maintain_daily_revenue,
    summarize_pending_revenue_lines,
)
from tillhouse.streaming.runtime import read_inbox, streaming_session
from tillhouse.streaming.sales import (
    read_lines_awaiting_orders,
    maintain_sales,
    read_streamed_sales,
)


class FileStreamSource:
    def __init__(self, spark, folder, table):
        self.spark = spark
        self.folder = str(folder)
        self.table = table
        self.stream = read_inbox(
            spark, self.folder, create_raw_df(spark, table, []).schema
        )

    def deliver(self, *records):
        create_raw_df(self.spark, self.table, records).coalesce(1).write.parquet(
            self.folder, mode="append"
        )


@pytest.fixture
def inbox(spark, tmp_path_factory):
    session = streaming_session(spark, state_partitions=2)
    return lambda table: FileStreamSource(
        session, tmp_path_factory.mktemp("inbox"), table
    )


@pytest.fixture
def run_with_a_stop(monkeypatch):
    """Fail a job right after its next table commit, then restart it so that Spark replays the same micro-batch."""

    def run(start_job):
        original_append = Journal.append

        def append_and_fail(journal, record):
            original_append(journal, record)
            raise RuntimeError("stopped after the commit")

        with monkeypatch.context() as patch:
            patch.setattr(Journal, "append", append_and_fail)
            with pytest.raises(
                StreamingQueryException, match="stopped after the commit"
            ):
                start_job().awaitTermination()
        start_job().awaitTermination()

    return run


def test_orders_ignore_stale_updates_and_merge_same_day_batches(
    spark, inbox, warehouse, run_with_a_stop
):
    updates = inbox("order_updates")
    snapshot_df = create_raw_df(
        spark, "raw_orders", [order("1", "2023-01-01"), order("2", "2023-01-01")]
    )

    def start_job():
        return maintain_orders(updates.stream, snapshot_df, warehouse)

    updates.deliver(*on(DAY_2, order("1", "2024-03-01", status="expediee")))
    start_job().awaitTermination()
    updates.deliver(
        *on(DAY_1, order("1", "2024-02-01", status="annulee")),
        *on(DAY_2, order("1", "2024-03-01"))
    )
    run_with_a_stop(start_job)
    current_orders = rows(
        warehouse["current_orders"], "order_id", "status", "feed_date"
    )
    assert_same_rows(
        current_orders,
        [(1, "expediee", DAY_2), (1, "livree", DAY_2), (2, "livree", None)],
    )


def test_replayed_batch_does_not_double_count_revenue(
    shop, inbox, warehouse, run_with_a_stop
):
    lines = inbox("raw_order_lines")

    def start_job():
        return maintain_daily_revenue(
            lines.stream, shop.path, warehouse, follow_deliveries=False
        )

    lines.deliver(line("1", "10"), line("2", "30"))
    start_job().awaitTermination()
    lines.deliver(line("3", "10", "2"), line("4", "99"))
    run_with_a_stop(start_job)
    assert_same_rows(
        rows(warehouse["daily_revenue"].drop("channel")),
        [
            (date(2024, 1, 15), 2, 3000, 3000, 1200),
            (date(2024, 2, 1), 1, 1000, None, None),
        ],
    )
    assert rows(
        summarize_pending_revenue_lines(warehouse), "order_id", "line_rows"
    ) == [(99, 1)]


def test_sales_buffer_unmatched_lines_and_apply_late_corrections(
    shop, inbox, warehouse, run_with_a_stop
):
    orders = inbox("order_updates")
    lines = inbox("line_updates")

    def start_job():
        return maintain_sales(orders.stream, lines.stream, Tables(shop), warehouse)

    orders.deliver(*on(DAY_2, order("10", "2023-05-01", status="retournee")))
    lines.deliver(
        *on(
            DAY_2,
            line("5", "40"),
            line("junk", "40"),
            line("2", "99"),
            line("3", "20", product_id="0"),
        )
    )
    start_job().awaitTermination()
    assert_same_rows(
        rows(read_lines_awaiting_orders(warehouse), "line_id", "order_id"),
        [(5, 40), (None, 40), (2, 99)],
    )
    orders.deliver(*on(DAY_1, order("40", "2024-03-11"), order("10", "2024-01-01")))
    lines.deliver(*on(DAY_1, line("2", "20")), *on(DAY_3, line("", "40")))
    run_with_a_stop(start_job)
    assert rows(read_lines_awaiting_orders(warehouse), "line_id") == [(2,)]
    expected = [
        (1, "retournee"),
        (4, "annulee"),
        (5, "livree"),
        (None, "livree"),
        (None, "livree"),
    ]
    assert_same_rows(
        rows(read_streamed_sales(warehouse), "line_id", "status"), expected
    )


def test_late_arriving_earlier_success_updates_double_charges(
    inbox, warehouse, run_with_a_stop
):
    attempts = inbox("raw_payments")
    attempts.deliver(
        payment("5", "10", "500"), payment("6", "10", "600"), payment("7", "20")
    )
    maintain_double_charges(attempts.stream, warehouse).awaitTermination()
    assert rows(warehouse["double_charges"]) == [(10, 2, 5, 500, 1, 600)]
    attempts.deliver(payment("1", "10", "100"), payment("0", "10", status="echoue"))
    run_with_a_stop(lambda: maintain_double_charges(attempts.stream, warehouse))
    assert rows(warehouse["double_charges"]) == [(10, 4, 1, 100, 2, 1100)]


def test_late_arriving_earlier_signup_becomes_survivor(
    inbox, warehouse, run_with_a_stop
):
    signups = inbox("raw_customers")
    signups.deliver(
        customer("1", "a@shop.example", "2024-02-01"), customer("3", "b@shop.example")
    )
    maintain_survivors(signups.stream, warehouse).awaitTermination()
    signups.deliver(customer("2", "A@shop.example", "2024-01-01"))
    run_with_a_stop(lambda: maintain_survivors(signups.stream, warehouse))
    survivors = rows(
        warehouse["customer_survivors"], "email", "survivor_id", "email_rows"
    )
    assert_same_rows(survivors, [("a@shop.example", 2, 2), ("b@shop.example", 3, 1)])


def test_order_payment_join_matches_regardless_of_stream_lag(inbox, warehouse):
    orders = inbox("order_updates")
    attempts = inbox("payment_updates")
    days = [DAY_1 + timedelta(days=offset) for offset in range(30)]
    attempts.deliver(
        *[
            (*payment(str(payment_id), "1"), days[payment_id])
            for payment_id in (0, 1, 5, 6, 29)
        ]
    )
    for order_batch in (
        [],
        on(days[3], order("1", "")),
        on(days[3], order("1", "", channel="whatsapp")),
    ):
        orders.deliver(*order_batch)
        match_order_payments(
            orders.stream, attempts.stream, warehouse
        ).awaitTermination()
    pairs = rows(warehouse["order_payments"], "payment_id", "channel")
    assert_same_rows(
        pairs,
        [
            (payment_id, channel)
            for payment_id in (1, 5)
            for channel in ("site_web", "whatsapp")
        ],
    )


def test_salt_counts_are_persisted_with_checkpoint(inbox, warehouse):
    orders = inbox("order_updates")
    attempts = inbox("payment_updates")
    orders.deliver()
    attempts.deliver(
        *on(DAY_1, *[payment(str(payment_id), "1") for payment_id in range(20)])
    )
    match_order_payments(
        orders.stream, attempts.stream, warehouse, salts=SaltCounts(1, 9)
    ).awaitTermination()
    orders.deliver(*on(DAY_1, order("1", "")))
    with pytest.raises(ValueError, match="split by"):
        match_order_payments(
            orders.stream, attempts.stream, warehouse, salts=SaltCounts()
        )
    match_order_payments(orders.stream, attempts.stream, warehouse).awaitTermination()
    assert warehouse["order_payments"].count() == 20
