"""Streaming jobs that detect double charges and join payment attempts to orders."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillhouse.cleaning.tables import PAYMENT_SUCCEEDED, clean_orders, cast_payments
from tillhouse.functions.dates import utc_midnight
from tillhouse.functions.numbers import zero_if_null
from tillhouse.operators.joins import drop_null_keys
from tillhouse.sources.files import Journal
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runtime import (
    AVAILABLE_NOW,
    Trigger,
    checkpoint_path,
    start,
    upsert_into,
)

DOUBLE_CHARGES = "double_charges"
ORDER_PAYMENTS = "order_payments"


class SaltCounts(NamedTuple):
    """The number of salt values per order id on the order and payment attempt sides of the join.

    Each pair of salts forms a separate join key, spreading a skewed order across tasks. In exchange, each side
    is replicated in state once per salt value of the other side.
    """

    orders: int = 2
    attempts: int = 4


def maintain_double_charges(
    attempts: DataFrame, warehouse: Warehouse, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert orders with multiple successful payments into ``double_charges`` as attempts arrive.

    The state per order holds running totals and the successful payment with the lowest id, so a late-arriving
    earlier payment replaces it. The attempt count increases monotonically, so it serves as the upsert version.
    """
    is_success = col("payment_status") == PAYMENT_SUCCEEDED
    double_charges = (
        drop_null_keys(cast_payments(attempts), ["order_id", "payment_id"])
        .groupBy("order_id")
        .agg(
            count("*").alias("attempts"),
            count_if(is_success).alias("successes"),
            F.min(when(is_success, struct("payment_id", "amount"))).alias("first"),
            F.sum(when(is_success, col("amount"))).alias("charged"),
        )
        .where(col("successes") > 1)
        .select(
            "order_id",
            "attempts",
            col("first.payment_id").alias("first_payment_id"),
            col("first.amount").alias("first_amount"),
            (col("successes") - 1).alias("duplicates"),
            (zero_if_null("charged") - zero_if_null("first.amount")).alias(
                "duplicate_amount"
            ),
        )
    )
    upsert = upsert_into(
        warehouse.committed(DOUBLE_CHARGES), "order_id", version="attempts"
    )
    return start(
        double_charges.writeStream.outputMode("update").foreachBatch(upsert),
        warehouse,
        DOUBLE_CHARGES,
        trigger,
    )


def match_order_payments(
    orders: DataFrame,
    attempts: DataFrame,
    warehouse: Warehouse,
    trigger: Trigger = AVAILABLE_NOW,
    within_days: int = 3,
    salts: SaltCounts | None = None,
) -> StreamingQuery:
    """Join orders and attempts with feed dates less than ``within_days`` apart, appending to ``order_payments``.

    Each stream must arrive in ``feed_date`` order, but either may lag: a row stays in state until the slower
    stream's watermark passes its join window. The ``salts`` are stored with the checkpoint, so they can be
    omitted on restart but cannot be changed.
    """
    salts = _get_or_store_salt_counts(warehouse, salts)
    salted_orders = _with_event_time(
        clean_orders(orders, keep=["feed_date"]), "order"
    ).select(
        "order_id",
        "order_feed_date",
        "order_delivered",
        "order_time",
        "channel",
        _assign_salt(salts.orders, "order_time", "channel", "order_feed_date").alias(
            "order_salt"
        ),
    )
    valid_attempts = drop_null_keys(
        cast_payments(attempts, keep=["feed_date"]), ["payment_id"]
    )
    salted_attempts = _with_event_time(valid_attempts, "payment").select(
        "order_id",
        "payment_id",
        "payment_feed_date",
        "payment_delivered",
        "amount",
        "payment_status",
        _assign_salt(salts.attempts, "payment_id", "amount", "payment_feed_date").alias(
            "attempt_salt"
        ),
    )
    window = expr(f"INTERVAL {within_days:d} DAYS")
    payment_event_time = col("payment_delivered")
    order_payments = (
        salted_orders.withColumn("attempt_salt", _explode_salts(salts.attempts))
        .join(
            salted_attempts.withColumn("order_salt", _explode_salts(salts.orders)),
            ["order_id", "order_salt", "attempt_salt"],
        )
        .where(
            (payment_event_time > col("order_delivered") - window)
            & (payment_event_time < col("order_delivered") + window)
        )
        .select(
            "order_id",
            "payment_id",
            "order_feed_date",
            "payment_feed_date",
            "order_time",
            "channel",
            "amount",
            "payment_status",
        )
    )
    writer = order_payments.writeStream.format("parquet").option(
        "path", warehouse.path_of(ORDER_PAYMENTS)
    )
    return start(writer, warehouse, ORDER_PAYMENTS, trigger)


def _get_or_store_salt_counts(
    warehouse: Warehouse, requested_salts: SaltCounts | None
) -> SaltCounts:
    journal = Journal(
        warehouse.spark, f"{checkpoint_path(warehouse, ORDER_PAYMENTS)}/salts"
    )
    if journal.last() is None:
        if requested_salts and min(requested_salts) < 1:
            raise ValueError("each side needs at least one salt")
        journal.append((requested_salts or SaltCounts())._asdict())
    stored_salts = SaltCounts(**journal.last())
    if requested_salts not in (None, stored_salts):
        raise ValueError(
            f"the checkpoint of {ORDER_PAYMENTS} holds rows split by {stored_salts}"
        )
    return stored_salts


def _assign_salt(num_salts: int, *columns: str) -> Column:
    """Hash ``columns`` into a salt, including the partition id to spread duplicates read by different tasks."""
    return pmod(F.hash(*columns, spark_partition_id()), lit(num_salts))


def _explode_salts(num_salts: int) -> Column:
    return explode(sequence(lit(0), lit(num_salts - 1)))


def _with_event_time(df: DataFrame, prefix: str) -> DataFrame:
    events = df.withColumns(
        {
            f"{prefix}_feed_date": col("feed_date"),
            f"{prefix}_delivered": utc_midnight("feed_date"),
        }
    )
    # The watermark delay allows one day's rows to arrive across several batches.
    return events.withWatermark(f"{prefix}_delivered", "1 day")
