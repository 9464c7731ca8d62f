"""A six-order delivery business built in memory for exact expected values.

All rows are made up for the tests.  Products: Bread 11.00 (reduced
VAT), Coffee 120.00, Gum 0.03; campaign A has users 1 and 2, campaign B
user 3, each with a budget of 100.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from deliverlens.sources.schemas import SCHEMAS
from deliverlens.sources.tables import Tables


def ts(month: int, day: int, hour: int, minute: int) -> dt.datetime:
    return dt.datetime(2022, month, day, hour, minute)


# order, user, created, basket, cancelled at, courier, accepted, delivered
ORDERS = [
    (1, 1, ts(8, 31, 10, 0), [1, 1, 2], None, 1, ts(8, 31, 10, 1), ts(8, 31, 10, 21)),
    (2, 1, ts(8, 31, 10, 30), [2, 3], None, 1, ts(8, 31, 10, 31), ts(8, 31, 10, 52)),
    (3, 2, ts(8, 31, 23, 58), [2], ts(9, 1, 0, 2), 2, ts(8, 31, 23, 59), None),
    (4, 2, ts(9, 1, 10, 0), [1], None, 2, ts(9, 1, 10, 1), ts(9, 1, 10, 16)),
    (5, 3, ts(9, 1, 23, 50), [2, 99], None, 3, ts(9, 1, 23, 51), ts(9, 2, 0, 11)),
    (6, 1, ts(9, 7, 12, 0), [1, 2], None, 1, ts(9, 7, 12, 1), None),
]


def golden_tables(spark) -> Tables:
    def frame(name, rows):
        return spark.createDataFrame(rows, SCHEMAS[name])

    user_rows, courier_rows = [], []
    for order, user, created, _, cancelled, courier, accepted, delivered in ORDERS:
        user_rows.append((user, order, "create_order", created))
        if cancelled:
            user_rows.append((user, order, "cancel_order", cancelled))
        courier_rows.append((courier, order, "accept_order", accepted))
        if delivered:
            courier_rows.append((courier, order, "deliver_order", delivered))
    return Tables(
        delivery_orders=frame("delivery_orders", [(o, c, b) for o, _, c, b, *_ in ORDERS]),
        user_actions=frame("user_actions", user_rows),
        courier_actions=frame("courier_actions", courier_rows),
        products=frame(
            "products",
            [(1, "Bread", Decimal("11.00")), (2, "Coffee", Decimal("120.00")), (3, "Gum", Decimal("0.03"))],
        ),
        vat_reduced=frame("vat_reduced", [("bread",)]),
        cost_rates=frame(
            "cost_rates",
            [
                (dt.date(2022, 8, 1), Decimal("120000"), Decimal("140"), Decimal("150"), Decimal("400")),
                (dt.date(2022, 9, 1), Decimal("150000"), Decimal("115"), Decimal("150"), Decimal("500")),
            ],
        ),
        campaign_users=frame("campaign_users", [(1, "A"), (2, "A"), (3, "B")]),
        campaign_budgets=frame("campaign_budgets", [("A", Decimal("100")), ("B", Decimal("100"))]),
    )
