"""Schema contracts for the dimension and fact tables."""

DIM_CUSTOMER = "customer_id bigint, full_name string, city string, country string, signup_date date"

DIM_PRODUCT = """
    product_id bigint, product_name string, category string, unit_price bigint, unit_cost bigint, status string
"""

DIM_CALENDAR = """
    calendar_day date, year_number bigint, month_number bigint, month_name string, year_month string,
    weekday_number bigint, day_name string, is_weekend boolean
"""

FACT_SALES = """
    line_id bigint, order_id bigint, customer_id bigint, product_id bigint, order_day date, status string,
    channel string, quantity bigint, line_amount bigint, line_cost bigint, line_margin bigint, order_time timestamp
"""

FACT_PAYMENTS = """
    payment_id bigint, order_id bigint, customer_id bigint, order_day date, channel string, payment_method string,
    payment_status string, is_success bigint, is_duplicate bigint, is_first_success bigint, amount bigint,
    order_time timestamp
"""
