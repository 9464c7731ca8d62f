"""Audience reports: growth of users and couriers, paying shares and order frequency."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deliverlens.functions.dates import day
from deliverlens.functions.numeric import percent
from deliverlens.operators.activity import (
    active_couriers_per_day,
    daily_user_activity,
    first_dates,
    newcomers,
)
from deliverlens.operators.orders import flag_user_actions, order_totals, valid_creations
from deliverlens.operators.series import period_change, previous, running_total
from deliverlens.sources.schemas import CANCEL_ORDER


def _growth_double(col: str) -> F.Column:
    """Unrounded percent change from the previous row, as double."""
    prev = previous(col, ["date"])
    q = F.try_divide(((F.col(col) - prev) * 100).cast("decimal(22,2)"), prev.cast("decimal(20,2)"))
    return q.cast("double")


def audience_growth(user_actions: DataFrame, courier_actions: DataFrame) -> DataFrame:
    """New and cumulative users and couriers per date on which someone is new,
    with row-over-row change of the new counts and growth of the totals."""
    daily = running_total(
        newcomers(user_actions, courier_actions),
        {"total_users": "new_users", "total_couriers": "new_couriers"},
        ["date"],
    )
    daily = period_change(
        daily,
        {
            "new_users_change": "new_users",
            "new_couriers_change": "new_couriers",
            "total_couriers_growth": "total_couriers",
        },
        ["date"],
    ).withColumn("total_users_growth", _growth_double("total_users"))
    return daily.select(
        "date",
        "new_users",
        "new_couriers",
        F.col("total_users").cast("bigint"),
        F.col("total_couriers").cast("bigint"),
        "new_users_change",
        "new_couriers_change",
        "total_users_growth",
        "total_couriers_growth",
    ).orderBy("date")


def active_audience_share(user_actions: DataFrame, courier_actions: DataFrame) -> DataFrame:
    """Paying users and active couriers on dates with a newcomer, also as a
    percent of all users and couriers seen so far."""
    daily = running_total(
        newcomers(user_actions, courier_actions),
        {"total_users": "new_users", "total_couriers": "new_couriers"},
        ["date"],
    )
    payers = daily_user_activity(user_actions).select("date", "paying_users")
    couriers = active_couriers_per_day(courier_actions)
    out = daily.join(payers, "date", "left").join(couriers, "date", "left")
    out = out.withColumn("paying_users", F.coalesce("paying_users", F.lit(0)).cast("bigint")).withColumn(
        "active_couriers", F.coalesce("active_couriers", F.lit(0)).cast("bigint")
    )
    return out.select(
        "date",
        "paying_users",
        "active_couriers",
        percent("paying_users", "total_users").alias("paying_users_share"),
        percent("active_couriers", "total_couriers").alias("active_couriers_share"),
    ).orderBy("date")


def _null_if_zero(col: str) -> F.Column:
    return F.when(F.col(col) > 0, F.col(col))


def order_frequency_share(user_actions: DataFrame) -> DataFrame:
    """Per date of the log, percent of paying users with one valid order and with several."""
    flagged = flag_user_actions(user_actions)
    per_user = flagged.groupBy("date", "user_id").agg(
        F.count_distinct(F.when(F.col("valid"), F.col("order_id"))).alias("n")
    )
    per_day = per_user.groupBy("date").agg(
        F.count_if(F.col("n") >= 1).alias("payers"),
        F.count_if(F.col("n") == 1).alias("single"),
        F.count_if(F.col("n") > 1).alias("several"),
    )
    return per_day.select(
        "date",
        percent(_null_if_zero("single"), "payers").alias("single_order_users_share"),
        percent(_null_if_zero("several"), "payers").alias("several_orders_users_share"),
    ).orderBy("date")


def first_order_share(user_actions: DataFrame) -> DataFrame:
    """Per date of the log: valid orders, first orders and new users' orders, with shares."""
    flagged = flag_user_actions(user_actions)
    # One row per user and date: the window orders no more rows of a user than there are days.
    days = flagged.groupBy("user_id", "date").agg(F.count_if("valid").alias("created"))
    user = Window.partitionBy("user_id")
    bought = F.when(F.col("created") > 0, F.col("date"))
    starts = days.select("date", "created", F.min("date").over(user).alias("first_date"), F.min(bought).over(user).alias("first_valid_date"))
    firsts = starts.groupBy("date").agg(
        F.nullif(F.count_if(F.col("date") == F.col("first_valid_date")), F.lit(0)).alias("first_orders"),
        F.nullif(F.sum(F.when(F.col("date") == F.col("first_date"), F.col("created"))), F.lit(0)).alias("new_users_orders"),
    )
    orders = flagged.filter("valid").groupBy("date").agg(F.count_distinct("order_id").alias("orders"))
    out = firsts.join(orders, "date", "left").withColumn("orders", F.coalesce("orders", F.lit(0)))
    return out.select(
        "date",
        F.col("orders").cast("bigint"),
        "first_orders",
        "new_users_orders",
        percent("first_orders", "orders").alias("first_orders_share"),
        percent("new_users_orders", "orders").alias("new_users_orders_share"),
    ).orderBy("date")


def repeat_order_interval(user_actions: DataFrame) -> DataFrame:
    """Distribution of whole days between a user's consecutive valid orders.

    Each order is placed at its earliest ``create_order`` time.  Orders
    sorted by time are grouped by date, so a user-date with ``c`` orders
    contributes ``c - 1`` pairs with gap 0, and consecutive order dates
    contribute one pair each.  The window therefore runs over distinct
    user-dates, which bounds the rows of even the most active user by
    the number of calendar days.
    """
    orders = (
        valid_creations(user_actions)
        .groupBy("user_id", "order_id")
        .agg(F.min("time").alias("t"))
        .withColumn("date", day("t"))
    )
    user_dates = orders.groupBy("user_id", "date").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("user_id").orderBy("date")
    gaps = user_dates.withColumn("gap", F.datediff("date", F.lag("date").over(w)))
    cross = gaps.filter(F.col("gap").isNotNull()).select("user_id", F.col("gap").alias("gap_days"), F.lit(1).alias("pairs"))
    same = user_dates.filter(F.col("c") > 1).select(
        "user_id", F.lit(0).alias("gap_days"), (F.col("c") - 1).alias("pairs")
    )
    per_user = cross.unionByName(same).groupBy("gap_days", "user_id").agg(F.sum("pairs").alias("pairs"))
    return (
        per_user.groupBy("gap_days")
        .agg(F.sum("pairs").cast("bigint").alias("pairs"), F.count(F.lit(1)).cast("bigint").alias("users"))
        .select(F.col("gap_days").cast("int"), "pairs", "users")
        .orderBy("gap_days")
    )


def user_order_summary(
    delivery_orders: DataFrame, products: DataFrame, user_actions: DataFrame
) -> DataFrame:
    """Per user: first and last activity dates, valid and cancelled orders, spend, active days."""
    flagged = flag_user_actions(user_actions)
    days = (
        flagged.select("user_id", "date")
        .distinct()
        .groupBy("user_id")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count(F.lit(1)).cast("bigint").alias("active_days"),
        )
    )
    per_order = flagged.groupBy("user_id", "order_id").agg(
        F.bool_or("valid").alias("v"),
        F.bool_or(F.col("action") == CANCEL_ORDER).alias("c"),
    )
    valued = per_order.join(order_totals(delivery_orders, products).select("order_id", "order_value"), "order_id", "left")
    orders = valued.groupBy("user_id").agg(
        F.count_if("v").cast("bigint").alias("valid_orders"),
        F.count_if("c").cast("bigint").alias("cancelled_orders"),
        F.sum(F.when(F.col("v"), F.col("order_value"))).cast("decimal(38,2)").alias("spend"),
    )
    return days.join(orders, "user_id").select(
        "user_id", "first_date", "last_date", "valid_orders", "cancelled_orders", "spend", "active_days"
    )


__all__ = [
    "audience_growth",
    "active_audience_share",
    "order_frequency_share",
    "first_order_share",
    "repeat_order_interval",
    "user_order_summary",
    "first_dates",
]
