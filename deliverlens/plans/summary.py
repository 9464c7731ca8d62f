"""Dashboard summary joining the daily reports on date."""

from __future__ import annotations

from pyspark.sql import DataFrame

from deliverlens.operators.activity import cumulative_audience
from deliverlens.plans.operations import delivery_time
from deliverlens.plans.profit import daily_profit
from deliverlens.plans.revenue import daily_revenue, daily_unit_economics
from deliverlens.sources.sinks import write_table
from deliverlens.sources.tables import Tables


def daily_kpi_summary(t: Tables) -> DataFrame:
    """One row per revenue date with unit economics, profit, audience and delivery time.

    Every value is the one its own report gives for the date; each input
    is already one row per date, so the joins are small.
    """
    o, p, ua, ca = t.delivery_orders, t.products, t.user_actions, t.courier_actions
    rev = daily_revenue(o, p, ua).select("date", "revenue", "total_revenue")
    unit = daily_unit_economics(o, p, ua)
    profit = daily_profit(o, p, ua, ca, t.vat_reduced, t.cost_rates).select("date", "costs", "tax", "gross_profit")
    audience = cumulative_audience(ua, ca).select("date", "new_users", "total_users")
    minutes = delivery_time(ca, ua).filter("date IS NOT NULL").withColumnRenamed(
        "minutes_to_deliver", "delivery_minutes"
    )
    return (
        rev.join(unit, "date", "left")
        .join(profit, "date", "left")
        .join(audience, "date", "left")
        .join(minutes, "date", "left")
        .select(
            "date",
            "revenue",
            "total_revenue",
            "arpu",
            "arppu",
            "aov",
            "costs",
            "tax",
            "gross_profit",
            "new_users",
            "total_users",
            "delivery_minutes",
        )
        .orderBy("date")
    )


def write_daily_kpi_summary(t: Tables, out: str) -> DataFrame:
    """Write the summary as a Parquet table at ``out`` and return it, sorted by date.

    The dashboard reads the written table rather than recomputing the
    five reports behind it; reading it back also gives the caller a plan
    without their lineage.
    """
    write_table(daily_kpi_summary(t), out)
    return t.delivery_orders.sparkSession.read.parquet(out).orderBy("date")
