"""Default data quality check suites. They are plain lists: extend them, or pass custom ones to any job."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.cleaning.tables import PAYMENT_FAILED, PAYMENT_SUCCEEDED
from tillhouse.quality.checks import (
    ERROR,
    WARN,
    Check,
    accepted_values,
    expression,
    not_null,
    relationship,
    unique,
)
from tillhouse.quality.reconciliation import reconcile_revenue

# Accepted values for the code columns of the cleaned feeds.
PRODUCT_STATUSES = ("actif", "inactif")
ORDER_STATUSES = ("en_preparation", "expediee", "livree", "annulee", "retournee")
PAYMENT_METHODS = ("mobile_money", "carte_bancaire", "paiement_livraison")
PAYMENT_STATUSES = (PAYMENT_SUCCEEDED, PAYMENT_FAILED)
FLAG_VALUES = (0, 1)


def _primary_key_checks(table: str, column: str) -> list[Check]:
    return [unique(table, column), not_null(table, column)]


def _not_null_checks(table: str, *columns: str) -> list[Check]:
    return [not_null(table, column) for column in columns]


def _flag_checks(table: str, *columns: str) -> list[Check]:
    return [accepted_values(table, column, FLAG_VALUES) for column in columns]


def _reconciliation_errors(sales: DataFrame, payments: DataFrame) -> DataFrame:
    return reconcile_revenue(sales, payments).where(col("outcome") == ERROR)


CLEANED_CHECKS = [
    *_primary_key_checks("clean_customers", "customer_id"),
    *_primary_key_checks("clean_customers", "email"),
    *_not_null_checks("clean_customers", "signup_date"),
    *_primary_key_checks("clean_products", "product_id"),
    *_not_null_checks("clean_products", "unit_price", "unit_cost"),
    accepted_values("clean_products", "status", PRODUCT_STATUSES),
    *_primary_key_checks("clean_orders", "order_id"),
    *_not_null_checks("clean_orders", "customer_id", "order_time", "status", "channel"),
    accepted_values("clean_orders", "status", ORDER_STATUSES),
    # Only a warning: the fact tables remap these orders to the surviving customer record or the unknown member.
    relationship("clean_orders", "customer_id", "clean_customers", severity=WARN),
    *_primary_key_checks("clean_order_lines", "line_id"),
    *_not_null_checks("clean_order_lines", "order_id", "product_id", "quantity"),
    relationship("clean_order_lines", "order_id", "clean_orders"),
    relationship("clean_order_lines", "product_id", "clean_products"),
    *_primary_key_checks("clean_payments", "payment_id"),
    *_not_null_checks(
        "clean_payments", "order_id", "amount", "payment_method", "payment_status"
    ),
    *_flag_checks("clean_payments", "is_success", "is_duplicate"),
    accepted_values("clean_payments", "payment_method", PAYMENT_METHODS),
    accepted_values("clean_payments", "payment_status", PAYMENT_STATUSES),
    relationship("clean_payments", "order_id", "clean_orders"),
    expression("clean_payments", "amount", "non_negative", lambda amount: amount < 0),
]

MART_CHECKS = [
    *_primary_key_checks("dim_customer", "customer_id"),
    *_primary_key_checks("dim_product", "product_id"),
    *_primary_key_checks("dim_calendar", "calendar_day"),
    *_primary_key_checks("fact_sales", "line_id"),
    *_not_null_checks(
        "fact_sales",
        "customer_id",
        "product_id",
        "order_day",
        "quantity",
        "line_amount",
        "order_time",
    ),
    relationship("fact_sales", "customer_id", "dim_customer"),
    relationship("fact_sales", "product_id", "dim_product"),
    relationship("fact_sales", "order_day", "dim_calendar", "calendar_day"),
    *_primary_key_checks("fact_payments", "payment_id"),
    *_not_null_checks("fact_payments", "customer_id", "amount"),
    *_flag_checks("fact_payments", "is_success", "is_duplicate", "is_first_success"),
    relationship("fact_payments", "customer_id", "dim_customer"),
    Check(
        "fact_payments",
        "amount",
        "reconciliation",
        query=_reconciliation_errors,
        reads=("fact_sales", "fact_payments"),
    ),
]

VAULT_CHECKS = [
    # Only warnings: the vault intentionally retains unknown customers and products.
    relationship("link_sale", "hub_customer_hk", "hub_customer", severity=WARN),
    relationship("link_sale", "hub_product_hk", "hub_product", severity=WARN),
    relationship("link_sale", "hub_order_hk", "hub_order"),
    relationship("link_payment", "hub_order_hk", "hub_order"),
    relationship("link_same_as", "hub_customer_hk", "hub_customer"),
    relationship("sat_customer", "hub_customer_hk", "hub_customer"),
    relationship("sat_product", "hub_product_hk", "hub_product"),
    relationship("sat_sale", "link_sale_hk", "link_sale"),
    relationship("sat_payment", "link_payment_hk", "link_payment"),
]

ALL_CHECKS = [*CLEANED_CHECKS, *MART_CHECKS, *VAULT_CHECKS]
