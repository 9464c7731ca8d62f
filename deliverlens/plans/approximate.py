"""Approximate dashboard figures: distinct counts, quantiles and top products.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``)
and quantiles use Greenwald-Khanna summaries (``percentile_approx``).
Both are mergeable partial aggregates, so each task sends one small
sketch per group across the network instead of the distinct values,
which keeps the shuffle independent of how many events a hot user or
day holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deliverlens.functions.dates import day
from deliverlens.operators.campaigns import members
from deliverlens.operators.durations import order_delivery_duration
from deliverlens.operators.orders import exclude_cancelled, flag_user_actions, order_totals, valid_orders

# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summaries: rank error at most 1/accuracy of the rows.
QUANTILE_ACCURACY = 10_000


def approx_daily_active_users(user_actions: DataFrame) -> DataFrame:
    """Approximate distinct active and paying users per date of the log."""
    flagged = flag_user_actions(user_actions)
    return flagged.groupBy("date").agg(
        F.approx_count_distinct("user_id", DISTINCT_RSD).cast("bigint").alias("active_users"),
        F.approx_count_distinct(F.when(F.col("valid"), F.col("user_id")), DISTINCT_RSD)
        .cast("bigint")
        .alias("paying_users"),
    )


def approx_delivery_minutes_quantiles(courier_actions: DataFrame, user_actions: DataFrame) -> DataFrame:
    """Median and 90th percentile of delivery minutes per acceptance date."""
    durations = exclude_cancelled(order_delivery_duration(courier_actions), user_actions).filter(
        F.col("minutes").isNotNull()
    )
    q = F.percentile_approx("minutes", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        durations.groupBy(F.col("accept_date").alias("date"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("orders"), q.alias("_q"))
        .select("date", "orders", F.col("_q")[0].alias("p50_minutes"), F.col("_q")[1].alias("p90_minutes"))
    )


def approx_order_value_quantiles(
    delivery_orders: DataFrame, products: DataFrame, user_actions: DataFrame
) -> DataFrame:
    """Quartiles of the value of never-cancelled, valued orders per creation date.

    An order whose catalogued products all lack a price has no value to
    rank, so it is left out of both the count and the quartiles.
    """
    values = (
        order_totals(valid_orders(delivery_orders, user_actions), products)
        .filter(F.col("order_value").isNotNull())
        .join(delivery_orders.select("order_id", day("creation_time").alias("date")), "order_id")
    )
    q = F.percentile_approx(F.col("order_value").cast("double"), [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (
        values.groupBy("date")
        .agg(F.count(F.lit(1)).cast("bigint").alias("orders"), q.alias("_q"))
        .select(
            "date",
            "orders",
            F.col("_q")[0].alias("p25"),
            F.col("_q")[1].alias("p50"),
            F.col("_q")[2].alias("p75"),
        )
    )


def approx_top_products(delivery_orders: DataFrame, user_actions: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` products with the most units in never-cancelled orders.

    Units per product are counted exactly: the count is a partial
    aggregate whose shuffle is one row per product and task, cheaper than
    any sketch would make it, and exact counts satisfy every error bound.
    The top ``k`` is taken with a bounded ordered take.
    """
    units = (
        valid_orders(delivery_orders, user_actions)
        .select(F.explode("product_ids").alias("product_id"))
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("units"))
    )
    top = units.orderBy(F.col("units").desc(), F.col("product_id").asc_nulls_last()).limit(k)
    w = Window.orderBy(F.col("units").desc(), F.col("product_id").asc_nulls_last())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "product_id", "units")


def approx_campaign_reach(user_actions: DataFrame, campaign_users: DataFrame) -> DataFrame:
    """Approximate distinct active members per campaign and date."""
    activity = user_actions.select("user_id", day("time").alias("date"))
    return (
        activity.join(members(campaign_users), "user_id")
        .groupBy("ads_campaign", "date")
        .agg(F.approx_count_distinct("user_id", DISTINCT_RSD).cast("bigint").alias("active_members"))
    )
