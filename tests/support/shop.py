"""A small synthetic shop dataset that passes all data quality checks, with two days of feed updates."""

from tests.support.feeds import (
    DAY_1,
    DAY_2,
    customer,
    line,
    on,
    order,
    payment,
    product,
)

AWA = customer("5", "awa@shop.example")
ALI = customer("6", "ali@shop.example", city="Dakar", country="SN")
PEN = product("7")
BALL = product("8", "5000 XOF", "4000", name="Ballon", category="Sport")

CLEAN_SHOP_TABLES = {
    "raw_customers": [AWA, ALI],
    "raw_products": [PEN, BALL],
    "raw_orders": [
        order("10", "2024-01-15 10:00:00"),
        order("20", "2024-03-10 00:00:00", "6", channel="whatsapp"),
        order("30", "2024-02-01 00:00:00", "6", "annulee"),
    ],
    "raw_order_lines": [
        line("1", "10", "3"),
        line("2", "20"),
        line("3", "20", product_id="8"),
        line("4", "30", "2"),
    ],
    "raw_payments": [payment("1", "10", "3000"), payment("2", "20", "6000")],
    "customer_exports": [
        *on(DAY_1, AWA, ALI),
        *on(DAY_2, AWA, customer("6", "ali@shop.example")),
    ],
    "product_exports": [
        *on(DAY_1, PEN, BALL),
        *on(DAY_2, product("7", cost="700"), BALL),
    ],
    "order_updates": [
        *on(DAY_1, order("40", "2024-03-11 05:00:00")),
        *on(DAY_2, order("50", "2024-03-09")),
    ],
    "line_updates": [*on(DAY_1, line("5", "40")), *on(DAY_2, line("6", "50"))],
    "payment_updates": on(DAY_2, payment("3", "40"), payment("4", "20", "6000")),
}
