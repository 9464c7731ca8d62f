"""Late cancellations: the final figure is daily revenue, and nothing late means nothing restated."""

import decimal

import pytest

from compare import rows_of_spark
from deliverlens import jobs


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_final_revenue_is_daily_revenue(spark, request, folder):
    path = request.getfixturevalue(folder)
    impact = rows_of_spark(jobs.late_cancellation_impact(spark, path))
    daily = {r[0]: r[1] for r in rows_of_spark(jobs.daily_revenue(spark, path))}
    assert impact
    for date, orders, late_orders, first, final, late, share in impact:
        assert late_orders <= orders
        if final is not None:
            assert final == daily[date]
        if late_orders == 0 and first is not None:
            assert first == final and decimal.Decimal(late) == 0
        if first is not None and final is not None:
            assert decimal.Decimal(first) - decimal.Decimal(final) == decimal.Decimal(late)


def test_some_cancellations_arrive_late(spark, sf001):
    rows = jobs.late_cancellation_impact(spark, sf001).collect()
    assert sum(r.late_cancelled_orders for r in rows) > 0
