"""Predict lapse (churn) risk: the probability that a customer makes no purchase for a year."""

from __future__ import annotations

from datetime import timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_and,
    col,
    count_if,
    date_sub,
    datediff,
    exp,
    greatest,
    lit,
    log1p,
    when,
)

from tillhouse.functions.numbers import zero_if_null
from tillhouse.operators.joins import drop_null_keys
from tillhouse.sources.scratch import stage_and_measure
from tillhouse.star.dimensions import UNKNOWN_CUSTOMER_ID
from tillhouse.star.facts import valid_sales

# Weights are rounded to this many decimals; beyond that, floating-point sums vary with task order.
_DECIMALS = 6


def lapse_risk(
    sales: DataFrame, horizon: timedelta = timedelta(days=365), holdout_modulus: int = 5
) -> DataFrame:
    """Score each customer as of a cutoff ``horizon`` before the latest sale, and flag whether they ``lapsed``.

    The logistic regression uses only features known at the cutoff. Customers whose id is a multiple of
    ``holdout_modulus`` are scored but excluded from training, and form the holdout set for evaluation.
    """
    orders = (
        drop_null_keys(valid_sales(sales), ["order_day"])
        .groupBy("order_id", "customer_id", "order_day")
        .agg(F.sum("line_amount").alias("amount"))
    )
    orders, latest_day = stage_and_measure(orders, F.max("order_day"))
    cutoff = date_sub(lit(latest_day).cast("date"), horizon.days)
    customers = _aggregate_customer_behaviour(orders, cutoff).withColumn(
        "held_out", col("customer_id") % holdout_modulus == 0
    )
    customers, lapse_rate = stage_and_measure(
        customers, avg(when(~col("held_out"), col("lapsed").cast("int")))
    )
    if lapse_rate in (None, 0.0, 1.0):
        risk = lit(0.5 if lapse_rate is None else lapse_rate)
    else:
        risk = _fit_risk_model(customers.where(~col("held_out")))
    return customers.select("customer_id", "held_out", "lapsed", risk.alias("risk"))


def _aggregate_customer_behaviour(orders: DataFrame, cutoff: Column) -> DataFrame:
    order_age_days = datediff(cutoff, "order_day")
    is_known_at_cutoff = order_age_days >= 0
    return (
        orders.where(col("customer_id") != UNKNOWN_CUSTOMER_ID)
        .groupBy("customer_id")
        .agg(
            bool_and(is_known_at_cutoff).alias("lapsed"),
            F.min(when(is_known_at_cutoff, order_age_days)).alias("days_since_last"),
            F.max(when(is_known_at_cutoff, order_age_days)).alias("days_since_first"),
            count_if(is_known_at_cutoff).alias("orders"),
            count_if(is_known_at_cutoff & (order_age_days < 90)).alias("recent_orders"),
            zero_if_null(F.sum(when(is_known_at_cutoff, col("amount")))).alias(
                "revenue"
            ),
        )
        .where(col("orders") > 0)
    )


def _features() -> list[Column]:
    avg_order_interval = (col("days_since_first") + 1) / col("orders")
    count_features = [
        col(name)
        for name in ("days_since_last", "days_since_first", "orders", "recent_orders")
    ]
    recency_ratio = col("days_since_last") / avg_order_interval
    revenue = greatest("revenue", lit(0))
    return [
        col("days_since_last") / 365,
        *map(log1p, [*count_features, recency_ratio, revenue]),
    ]


def _fit_risk_model(train_df: DataFrame) -> Column:
    features = _features()
    examples = train_df.select(
        array_to_vector(array(*features)).alias("features"),
        col("lapsed").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4).fit(examples)
    intercept, *weights = [
        round(float(weight), _DECIMALS)
        for weight in (model.intercept, *model.coefficients)
    ]
    log_odds = sum(
        (feature * weight for feature, weight in zip(features, weights, strict=True)),
        lit(intercept),
    )
    return 1 / (1 + exp(-log_odds))
