"""Cohort reports: retention and cumulative revenue per paying user."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deliverlens.functions.dates import day
from deliverlens.functions.numeric import money_sum, ratio
from deliverlens.operators.activity import first_dates
from deliverlens.operators.cohorts import cohort_activity
from deliverlens.operators.orders import exclude_cancelled, order_totals
from deliverlens.operators.series import running_total
from deliverlens.sources.schemas import CREATE_ORDER


def cohort_activity_report(user_actions: DataFrame) -> DataFrame:
    """Cohort sizes and active users by day offset for every first-activity cohort."""
    return cohort_activity(user_actions).select("start_date", "day_number", "cohort_size", "active_users")


def cohort_retention(user_actions: DataFrame) -> DataFrame:
    """Day-N retention of daily cohorts: active users over cohort size."""
    act = cohort_activity(user_actions)
    return act.select(
        F.trunc("start_date", "month").alias("start_month"),
        "start_date",
        "day_number",
        ratio("active_users", "cohort_size").alias("retention"),
    ).orderBy("start_date", "day_number")


def paying_pairs(
    delivery_orders: DataFrame, products: DataFrame, user_actions: DataFrame
) -> DataFrame:
    """Distinct (user_id, order_id) of ``create_order`` rows of never-cancelled,
    valued orders, with ``order_value`` and the order's creation ``order_date``."""
    values = exclude_cancelled(order_totals(delivery_orders, products), user_actions).join(
        delivery_orders.select("order_id", day("creation_time").alias("order_date")), "order_id"
    )
    pairs = user_actions.filter(F.col("action") == CREATE_ORDER).select("user_id", "order_id").distinct()
    return pairs.join(values, "order_id").select("user_id", "order_id", "order_value", "order_date")


def cohort_cumulative_arppu(
    delivery_orders: DataFrame, products: DataFrame, user_actions: DataFrame
) -> DataFrame:
    """Cumulative revenue per paying user by day since first activity, per daily cohort."""
    pairs = paying_pairs(delivery_orders, products, user_actions).join(
        first_dates(user_actions, "user_id").withColumnRenamed("first_date", "start_date"), "user_id"
    )
    pairs = pairs.withColumn("day_number", F.datediff("order_date", "start_date").cast("int")).filter(
        F.col("day_number") >= 0
    )
    payers = pairs.groupBy("start_date").agg(F.count_distinct("user_id").cast("bigint").alias("payers"))
    daily = pairs.groupBy("start_date", "day_number").agg(money_sum("order_value").alias("revenue"))
    out = running_total(daily, {"_cum": "revenue"}, ["day_number"], ["start_date"]).join(payers, "start_date")
    return out.select(
        "start_date", "day_number", "revenue", "payers", ratio("_cum", "payers").alias("cumulative_arppu")
    ).orderBy("start_date", "day_number")
