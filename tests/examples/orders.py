"""Test data for the orders table, its access policies and its change events."""

from decimal import Decimal

from tests.examples import at, rows

ONE, TWO = Decimal(1), Decimal(2)
# The first two payments are deliberately malformed JSON, and the third has a duplicate nested key.
PAYMENTS = rows(
    "order_id status payment",
    (1, "enviado", '{"importe":5,"region":"Norte"},"junk":1'),
    (2, "enviado", '{"importe":5,"region":"Norte"}}] trailing'),
    (3, "enviado", '{"importe":5,"region":"Norte","x":{"k":1,"k":2},"pasarela":"a"}'),
    (
        4,
        "enviado",
        '{ "pasarela" : "a", "moneda": null, "importe": "-2.0", "region": "Sur" }',
    ),
    (5, "cancelado", '{"pasarela":7,"moneda":"EUR","importe":"1e2","region":"Este"}'),
    customer_id=7,
    total=ONE,
)
READS = rows(
    "change_id node actor_id old_status",
    *[(1, "n1", None, None)] * 2,
    (2, "n2", None, None),
    (3, "n2", None, "cancelado"),
    (4, "n3", None, "enviado"),
    (5, "n3", 7, "cancelado"),
    (6, "n1", 8, None),
    (7, "n4", None, None),
    target_table="shop_orders",
)
LINES = rows(
    "quantity unit_price", (2, Decimal("0.50")), (2, Decimal("0.50")), (None, ONE)
)
EXTRACT = rows("order_id", (1,), (2,), (3,), (4,), total=ONE)


def changes(*values: tuple) -> list[dict]:
    columns = "change_id node op order_id new_total commit_ts replicated_at"
    return rows(columns, *values, target_table="shop_orders")
