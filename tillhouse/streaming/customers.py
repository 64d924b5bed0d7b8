"""Streaming deduplication of customer sign-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct
from pyspark.sql.streaming import StreamingQuery

from tillhouse.cleaning.identity import SURVIVOR_ORDER, with_identity
from tillhouse.operators.joins import drop_null_keys
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runtime import AVAILABLE_NOW, Trigger, start, upsert_into

CUSTOMER_SURVIVORS = "customer_survivors"


def maintain_survivors(
    signups: DataFrame, warehouse: Warehouse, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert each email's survivor id into ``customer_survivors``, using the batch survivorship rules.

    The row count per email increases monotonically, so it serves as the upsert version.
    """
    survivors = (
        with_identity(drop_null_keys(signups, ["email"]))
        .groupBy(col("_person").alias("email"))
        .agg(
            F.min(struct(*SURVIVOR_ORDER)).alias("survivor"),
            count("*").alias("email_rows"),
        )
        .select(
            "email",
            col("survivor._id").alias("survivor_id"),
            col("survivor._signup_day").alias("signup_date"),
            "email_rows",
        )
    )
    upsert = upsert_into(
        warehouse.committed(CUSTOMER_SURVIVORS), "email", version="email_rows"
    )
    writer = survivors.writeStream.outputMode("update").foreachBatch(upsert)
    return start(writer, warehouse, CUSTOMER_SURVIVORS, trigger)
