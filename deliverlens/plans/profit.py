"""Profit reports: VAT, operating costs, gross profit and courier bonuses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deliverlens.functions.dates import day
from deliverlens.functions.numeric import money_sum, percent
from deliverlens.operators.costs import (
    courier_day_deliveries,
    item_vat,
    operating_costs,
    product_vat,
    with_rates,
)
from deliverlens.operators.orders import unit_counts, valid_orders, with_cancelled_flag
from deliverlens.operators.series import running_total
from deliverlens.sources.schemas import DELIVER_ORDER

__all__ = ["item_vat", "daily_operating_costs", "daily_profit", "daily_profit_base", "courier_bonus_payroll", "order_contribution"]


def daily_operating_costs(
    delivery_orders: DataFrame,
    user_actions: DataFrame,
    courier_actions: DataFrame,
    cost_rates: DataFrame,
    bonus_min: int = 5,
) -> DataFrame:
    """Daily cost drivers and the four cost terms at the rates in force."""
    return operating_costs(delivery_orders, user_actions, courier_actions, cost_rates, bonus_min)


def daily_profit_base(
    delivery_orders: DataFrame,
    products: DataFrame,
    user_actions: DataFrame,
    courier_actions: DataFrame,
    vat_reduced: DataFrame,
    cost_rates: DataFrame,
    bonus_min: int = 5,
) -> DataFrame:
    """Per date: revenue, costs, tax and gross profit, before running totals.

    Rows are creation dates with a priced element of a never-cancelled
    order; costs of other dates are not charged.  Tax is rounded per
    unit, so it is the per-product rounded VAT times the units.
    """
    orders = valid_orders(delivery_orders, user_actions).withColumn("date", day("creation_time"))
    units = unit_counts(orders, ("date",))
    items = units.join(product_vat(products, vat_reduced), "product_id")
    sales = items.groupBy("date").agg(
        money_sum(F.col("units") * F.col("price")).alias("revenue"),
        money_sum(F.col("units") * F.col("vat")).alias("tax"),
    )
    costs = operating_costs(delivery_orders, user_actions, courier_actions, cost_rates, bonus_min).select(
        "date", "costs"
    )
    daily = sales.join(costs, "date", "left")
    return daily.select(
        "date",
        "revenue",
        "costs",
        "tax",
        (F.col("revenue") - F.col("costs") - F.col("tax")).cast("decimal(38,2)").alias("gross_profit"),
    )


def with_profit_totals(base: DataFrame) -> DataFrame:
    """Add running totals and profit ratios to per-date profit rows."""
    out = running_total(
        base,
        {
            "total_revenue": "revenue",
            "total_costs": "costs",
            "total_tax": "tax",
            "total_gross_profit": "gross_profit",
        },
        ["date"],
    )
    return out.select(
        "date",
        "revenue",
        "costs",
        "tax",
        "gross_profit",
        F.col("total_revenue").cast("decimal(38,2)"),
        F.col("total_costs").cast("decimal(38,2)"),
        F.col("total_tax").cast("decimal(38,2)"),
        F.col("total_gross_profit").cast("decimal(38,2)"),
        percent("gross_profit", "revenue").alias("gross_profit_ratio"),
        percent("total_gross_profit", "total_revenue").alias("total_gross_profit_ratio"),
    )


def daily_profit(
    delivery_orders: DataFrame,
    products: DataFrame,
    user_actions: DataFrame,
    courier_actions: DataFrame,
    vat_reduced: DataFrame,
    cost_rates: DataFrame,
    bonus_min: int = 5,
) -> DataFrame:
    """Daily and cumulative revenue, costs, included VAT and gross profit."""
    base = daily_profit_base(
        delivery_orders, products, user_actions, courier_actions, vat_reduced, cost_rates, bonus_min
    )
    return with_profit_totals(base).orderBy("date")


def courier_bonus_payroll(courier_actions: DataFrame, cost_rates: DataFrame, bonus_min: int = 5) -> DataFrame:
    """Bonus owed per courier and date with at least ``bonus_min`` deliveries.

    The amount is the ``bonus_cost`` in force on the date.  The
    courier-day count is a map-side partial aggregate, so a fleet account
    holding a large share of all rows still yields one row per day.
    """
    earned = courier_day_deliveries(courier_actions).filter(F.col("deliveries") >= bonus_min)
    return with_rates(earned, cost_rates).select(
        "courier_id", "date", "deliveries", F.col("bonus_cost").cast("decimal(38,2)").alias("amount")
    )


def order_contribution(
    delivery_orders: DataFrame,
    products: DataFrame,
    user_actions: DataFrame,
    courier_actions: DataFrame,
    vat_reduced: DataFrame,
    cost_rates: DataFrame,
) -> DataFrame:
    """What each order earns after VAT, assembly and delivery; it may be negative.

    Cancelled orders have no revenue, tax or assembly cost, but deliveries
    made for them still cost.  A cost whose rate is missing on its date is
    NULL, and the contribution with it.  Shows the baskets, hours and
    customers that lose money.
    """
    amounts = (
        valid_orders(delivery_orders, user_actions)
        .select("order_id", F.explode("product_ids").alias("product_id"))
        .join(product_vat(products, vat_reduced).select("product_id", "price", "vat"), "product_id")
        .groupBy("order_id")
        .agg(money_sum("price").alias("revenue"), money_sum("vat").alias("tax"))
    )
    trips = (
        courier_actions.filter(F.col("action") == DELIVER_ORDER)
        .groupBy("order_id", day("time").alias("date"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    cost = F.col("trips") * F.col("delivery_cost")
    deliveries = (
        with_rates(trips, cost_rates)
        .groupBy("order_id")
        .agg(F.when(F.bool_and(cost.isNotNull()), money_sum(cost)).alias("delivery"), F.lit(True).alias("delivered"))
    )
    dated = with_cancelled_flag(delivery_orders.select("order_id", day("creation_time").alias("date")), user_actions)
    none = F.lit(0).cast("decimal(38,2)")
    return (
        with_rates(dated, cost_rates)
        .join(amounts, "order_id", "left")
        .join(deliveries, "order_id", "left")
        .select(
            "order_id",
            "date",
            F.coalesce("revenue", none).alias("revenue"),
            F.coalesce("tax", none).alias("tax"),
            F.when(F.col("cancelled"), none).otherwise(F.col("assembly_cost").cast("decimal(38,2)")).alias("assembly"),
            F.when(F.col("delivered"), F.col("delivery")).otherwise(none).alias("delivery"),
        )
        .withColumn("contribution", (F.expr("revenue - tax - assembly - delivery")).cast("decimal(38,2)"))
    )
