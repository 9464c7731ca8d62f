"""Hand-worked expected rows of the reports on the six-order fixture."""

import datetime as dt
from decimal import Decimal

import pytest

from deliverlens.operators.activity import cumulative_audience
from deliverlens.plans import audience, campaigns, cohorts, operations, profit, revenue
from fixtures import golden_tables

N = None


def d(month, day):
    return dt.date(2022, month, day)


def dec(*values):
    return tuple(Decimal(v) if isinstance(v, str) else v for v in values)


@pytest.fixture(scope="module")
def t(spark):
    return golden_tables(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_daily_revenue(t):
    got = rows(revenue.daily_revenue(t.delivery_orders, t.products, t.user_actions))
    assert got == [
        (d(8, 31), *dec("262.03", "262.03"), N),
        (d(9, 1), *dec("131.00", "393.03", "-50.01")),
        (d(9, 7), *dec("131.00", "524.03", "0.00")),
    ]


def test_daily_unit_economics(t):
    got = rows(revenue.daily_unit_economics(t.delivery_orders, t.products, t.user_actions))
    assert got == [
        (d(8, 31), *dec("131.02", "262.03", "131.02")),
        (d(9, 1), *dec("65.50", "65.50", "65.50")),
        (d(9, 7), *dec("131.00", "131.00", "131.00")),
    ]


def test_running_unit_economics(t):
    got = rows(revenue.running_unit_economics(t.delivery_orders, t.products, t.user_actions))
    assert got == [
        (d(8, 31), *dec("131.02", "262.03", "131.02")),
        (d(9, 1), *dec("131.01", "131.01", "98.26")),
        (d(9, 7), *dec("174.68", "174.68", "104.81")),
    ]


def test_weekday_unit_economics(t):
    got = rows(revenue.weekday_unit_economics(t.delivery_orders, t.products, t.user_actions))
    assert got == [("Wednesday", 3, *dec("196.52", "393.03", "131.01"))]


def test_new_user_revenue(t):
    got = rows(revenue.new_user_revenue(t.delivery_orders, t.products, t.user_actions))
    assert got == [
        (d(8, 31), *dec("262.03", "262.03", "100.00", "0.00")),
        (d(9, 1), *dec("131.00", "120.00", "91.60", "8.40")),
        (d(9, 7), Decimal("131.00"), N, N, N),
    ]


def test_product_revenue_share(t):
    got = rows(revenue.product_revenue_share(t.delivery_orders, t.products, t.user_actions))
    assert got == [
        ("Coffee", *dec("480.00", "91.60")),
        ("Bread", *dec("44.00", "8.40")),
        ("OTHER", *dec("0.03", "0.01")),
    ]


def test_daily_profit(t):
    got = rows(
        profit.daily_profit(
            t.delivery_orders, t.products, t.user_actions, t.courier_actions, t.vat_reduced, t.cost_rates
        )
    )
    assert got == [
        (d(8, 31), *dec("262.03", "120580", "42.01", "-120359.98", "262.03", "120580", "42.01", "-120359.98",
                        "-45933.66", "-45933.66")),
        (d(9, 1), *dec("131.00", "150380", "21.00", "-150270.00", "393.03", "270960", "63.01", "-270629.98",
                       "-114709.92", "-68857.33")),
        (d(9, 7), *dec("131.00", "150115", "21.00", "-150005.00", "524.03", "421075", "84.01", "-420634.98",
                       "-114507.63", "-80269.26")),
    ]


def test_audience_growth(t):
    got = rows(audience.audience_growth(t.user_actions, t.courier_actions))
    assert got == [
        (d(8, 31), 2, 2, 2, 2, N, N, N, N),
        (d(9, 1), 1, 1, 3, 3, *dec("-50.00", "-50.00"), 50.0, Decimal("50.00")),
    ]


def test_active_audience_share(t):
    got = rows(audience.active_audience_share(t.user_actions, t.courier_actions))
    assert got == [(d(8, 31), 1, 1, *dec("50.00", "50.00")), (d(9, 1), 2, 2, *dec("66.67", "66.67"))]


def test_order_frequency_share(t):
    got = rows(audience.order_frequency_share(t.user_actions))
    assert got == [(d(8, 31), N, Decimal("100.00")), (d(9, 1), Decimal("100.00"), N), (d(9, 7), Decimal("100.00"), N)]


def test_first_order_share(t):
    got = rows(audience.first_order_share(t.user_actions))
    assert got == [
        (d(8, 31), 2, 1, 2, *dec("50.00", "100.00")),
        (d(9, 1), 2, 2, 1, *dec("100.00", "50.00")),
        (d(9, 7), 1, N, N, N, N),
    ]


def test_courier_load(t):
    got = rows(operations.courier_load(t.delivery_orders, t.user_actions, t.courier_actions))
    assert got == [(d(8, 31), *dec("1.00", "2.00")), (d(9, 1), *dec("1.00", "1.00")), (d(9, 7), N, N)]


def test_delivery_time(t):
    got = rows(operations.delivery_time(t.courier_actions, t.user_actions))
    assert got == [(d(8, 31), 21), (d(9, 1), 18), (d(9, 7), N)]


def test_hourly_load_delivered(t):
    got = rows(operations.hourly_load_delivered(t.delivery_orders, t.user_actions, t.courier_actions))
    assert got == [(10, 3, 0, Decimal("0.000")), (12, 0, 0, Decimal("0.000")), (23, 1, 1, Decimal("0.500"))]


def test_hourly_load_uncancelled(t):
    got = rows(operations.hourly_load_uncancelled(t.delivery_orders, t.user_actions))
    assert got == [(10, 3, N, N), (12, 1, N, N), (23, 1, 1, Decimal("0.500"))]


def test_cohort_retention(t):
    got = rows(cohorts.cohort_retention(t.user_actions))
    assert got == [
        (d(8, 1), d(8, 31), 0, Decimal("1.00")),
        (d(8, 1), d(8, 31), 1, Decimal("0.50")),
        (d(8, 1), d(8, 31), 7, Decimal("0.50")),
        (d(9, 1), d(9, 1), 0, Decimal("1.00")),
    ]


def test_campaign_cac(t):
    got = rows(campaigns.campaign_cac(t.user_actions, t.campaign_users, t.campaign_budgets))
    assert got == [("B", Decimal("100.00")), ("A", Decimal("50.00"))]


def test_campaign_roi(t):
    got = rows(
        campaigns.campaign_roi(t.delivery_orders, t.products, t.user_actions, t.campaign_users, t.campaign_budgets)
    )
    assert got == [("A", Decimal("304.03")), ("B", Decimal("20.00"))]


def test_campaign_average_check(t):
    got = rows(campaigns.campaign_average_check(t.delivery_orders, t.products, t.user_actions, t.campaign_users))
    assert got == [("B", Decimal("120.00")), ("A", Decimal("71.00"))]


def test_campaign_retention(t):
    got = rows(campaigns.campaign_retention(t.user_actions, t.campaign_users))
    assert got == [
        ("A", d(8, 31), 0, Decimal("1.00")),
        ("A", d(8, 31), 1, Decimal("0.50")),
        ("A", d(8, 31), 7, Decimal("0.50")),
        ("B", d(9, 1), 0, Decimal("1.00")),
    ]


def test_campaign_payback(t):
    got = rows(
        campaigns.campaign_payback(
            t.delivery_orders, t.products, t.user_actions, t.campaign_users, t.campaign_budgets
        )
    )
    assert got == [
        ("A", "Day 0", *dec("131.02", "50.00")),
        ("A", "Day 1", *dec("136.52", "50.00")),
        ("A", "Day 7", *dec("202.02", "50.00")),
        ("B", "Day 0", *dec("120.00", "100.00")),
    ]


def test_campaign_payback_day(t):
    got = rows(
        campaigns.campaign_payback_day(
            t.delivery_orders, t.products, t.user_actions, t.campaign_users, t.campaign_budgets
        )
    )
    assert got == [("A", 0, 7, *dec("202.02", "50.00")), ("B", 0, 0, *dec("120.00", "100.00"))]


def test_cumulative_audience_counts_busy_days(t):
    got = rows(cumulative_audience(t.user_actions, t.courier_actions))
    assert [r[0] for r in got] == [d(8, 31), d(9, 1), d(9, 2), d(9, 7)]
    assert got[-1][3:] == (3, 3)
