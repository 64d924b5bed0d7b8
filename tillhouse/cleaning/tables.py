"""Transformations that build the five cleaned tables.

Invalid values become null instead of failing the job. The ``is_missing_*`` flags are computed from the raw
strings, so an unflagged null means the value was present but could not be parsed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct, trim, when

from tillhouse.cleaning.identity import SURVIVOR_ORDER, with_identity
from tillhouse.functions.dates import utc_day
from tillhouse.functions.text import (
    blank_to_null,
    canonicalize,
    capitalize_first,
    full_name,
    lower_trimmed,
    slugify,
    upper_trimmed,
)
from tillhouse.operators.duplicates import flag_first, deduplicate_by_key
from tillhouse.operators.joins import drop_null_keys
from tillhouse.sources.feeds import CUSTOMERS, ORDER_LINES, ORDERS, PAYMENTS, PRODUCTS

# Canonical country names mapped to the lower-case variants found in the feed.
COUNTRY_SPELLINGS = {
    "Côte d'Ivoire": ("ci", "cote d'ivoire", "côte d'ivoire"),
    "Sénégal": ("sn", "senegal", "sénégal"),
    "France": ("fr", "france"),
    "Mali": ("ml", "mali"),
}

# The status codes of a payment attempt.
PAYMENT_SUCCEEDED = "reussi"
PAYMENT_FAILED = "echoue"


def clean_customers(
    raw: DataFrame, *, within: Sequence[str] = (), merge_missing_emails: bool = True
) -> DataFrame:
    """Clean customers and deduplicate by email, keeping the earliest sign-up without merging fields across rows.

    ``within`` lists extra key columns, such as ``feed_date``, so that each export is deduplicated separately.
    See :func:`with_identity` for ``merge_missing_emails``.
    """
    signups_df = with_identity(
        raw.select(*within, *CUSTOMERS.columns), merge_missing_emails
    )
    first_name = capitalize_first("first_name")
    last_name = upper_trimmed("last_name")
    return deduplicate_by_key(signups_df, [*within, "_person"], SURVIVOR_ORDER).select(
        col("_id").alias("customer_id"),
        lower_trimmed("email").alias("email"),
        first_name.alias("first_name"),
        last_name.alias("last_name"),
        full_name(first_name, last_name).alias("full_name"),
        lower_trimmed("city").alias("city"),
        canonicalize("country", COUNTRY_SPELLINGS).alias("country"),
        col("_signup_day").alias("signup_date"),
        blank_to_null("phone").alias("phone"),
        *CUSTOMERS.missing_flags(),
        *within,
    )


def clean_products(raw: DataFrame, *, keep: Sequence[str] = ()) -> DataFrame:
    """Cast and normalize products, preserving all rows and appending the raw columns listed in ``keep``."""
    return raw.select(
        PRODUCTS.typed("product_id"),
        trim("product_name").alias("product_name"),
        blank_to_null("category").alias("category"),
        PRODUCTS.typed("unit_price"),
        PRODUCTS.typed("unit_cost"),
        lower_trimmed("status").alias("status"),
        *PRODUCTS.missing_flags(),
        *keep,
    )


def clean_orders(raw: DataFrame, *, keep: Sequence[str] = ()) -> DataFrame:
    """Cast and normalize orders, preserving all rows and appending the raw columns listed in ``keep``."""
    return raw.withColumn("_time", ORDERS.typed("order_time")).select(
        ORDERS.typed("order_id"),
        ORDERS.typed("customer_id"),
        col("_time").alias("order_time"),
        utc_day("_time").alias("order_day"),
        lower_trimmed("status").alias("status"),
        lower_trimmed("channel").alias("channel"),
        *ORDERS.missing_flags(),
        *keep,
    )


def clean_order_lines(raw: DataFrame) -> DataFrame:
    """Cast order lines to their declared types, preserving all rows."""
    return raw.select(
        *map(ORDER_LINES.typed, ORDER_LINES.columns), *ORDER_LINES.missing_flags()
    )


def cast_payments(raw: DataFrame, *, keep: Sequence[str] = ()) -> DataFrame:
    """Cast and normalize payment attempts, preserving all rows. Unlike :func:`flag_retries`, supports streaming."""
    return raw.select(
        PAYMENTS.typed("payment_id"),
        PAYMENTS.typed("order_id"),
        PAYMENTS.typed("amount"),
        slugify("payment_method").alias("payment_method"),
        lower_trimmed("payment_status").alias("payment_status"),
        *PAYMENTS.missing_flags(),
        *keep,
    )


def flag_retries(attempts_df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add 0/1 flags marking each order's first success, sorted by ``order_by``, and later successes as duplicates."""
    is_success = col("_succeeded")
    is_first = col("_first")
    flags = {
        "is_success": is_success,
        "is_first_success": is_success & is_first,
        "is_duplicate": is_success & ~is_first,
    }
    outcomes_df = attempts_df.withColumn(
        "_succeeded", col("payment_status").eqNullSafe(PAYMENT_SUCCEEDED)
    )
    return (
        flag_first(outcomes_df, ["order_id", "_succeeded"], order_by, "_first")
        .withColumns({name: flag.cast("bigint") for name, flag in flags.items()})
        .drop("_succeeded", "_first")
    )


def clean_payments(raw: DataFrame) -> DataFrame:
    """Cast payment attempts and add retry flags so that an order charged twice is not double-counted.

    Attempts with a null id are dropped only after flagging: the charge did happen, so the
    order's other successes are still duplicates.
    """
    attempts_df = cast_payments(
        raw.withColumn("_raw", struct(*PAYMENTS.columns)), keep=["_raw"]
    )
    # Tied rows can differ only in whether a null was missing or unparseable, so only rows with nulls
    # need the raw strings as a tie-breaker.
    attempts_df = attempts_df.withColumn(
        "_raw", when(isnull("order_id") | isnull("amount"), col("_raw"))
    )
    flagged_df = flag_retries(
        attempts_df, ["payment_id", "amount", "payment_method", "_raw"]
    )
    return drop_null_keys(flagged_df, ["payment_id"]).select(
        *PAYMENTS.columns,
        "is_success",
        "is_first_success",
        "is_duplicate",
        *[f"is_missing_{name}" for name in PAYMENTS.columns],
    )
