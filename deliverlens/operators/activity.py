"""First-seen dates and daily activity of users and couriers.

Every operator here first reduces an event log to one row per
(entity, date) or per entity.  That bounds what a single very active
user or a fleet-partner courier can put into one group by the number of
calendar days, however many events it has, and lets partial aggregation
collapse repeated rows before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deliverlens.functions.dates import day
from deliverlens.operators.orders import (
    cancelled_order_ids,
    delivered_order_ids,
    flag_user_actions,
)
from deliverlens.sources.schemas import ACCEPT_ORDER, DELIVER_ORDER


def user_days(user_actions: DataFrame) -> DataFrame:
    """Distinct (user_id, date) with any row, plus ``paying``: a valid creation that day."""
    flagged = flag_user_actions(user_actions)
    return flagged.groupBy("user_id", "date").agg(F.bool_or("valid").alias("paying"))


def user_first_seen(user_actions: DataFrame) -> DataFrame:
    """Each user's first activity and first valid creation (time and date)."""
    flagged = flag_user_actions(user_actions)
    return flagged.groupBy("user_id").agg(
        F.min("time").alias("first_time"),
        F.min(F.when(F.col("valid"), F.col("time"))).alias("first_valid_time"),
    ).select(
        "user_id",
        "first_time",
        day("first_time").alias("first_date"),
        "first_valid_time",
        day("first_valid_time").alias("first_valid_date"),
    )


def first_dates(events: DataFrame, key: str) -> DataFrame:
    """Date of each entity's earliest row: (``key``, ``first_date``)."""
    return events.groupBy(key).agg(F.min("time").alias("_t")).select(key, day("_t").alias("first_date"))


def courier_first_seen(courier_actions: DataFrame) -> DataFrame:
    """Each courier's first row (any action) and first delivery time."""
    return courier_actions.groupBy("courier_id").agg(
        F.min("time").alias("first_time"),
        F.min(F.when(F.col("action") == DELIVER_ORDER, F.col("time"))).alias("first_delivery_time"),
    ).select("courier_id", "first_time", day("first_time").alias("first_date"), "first_delivery_time")


def daily_user_activity(user_actions: DataFrame) -> DataFrame:
    """Active users, paying users and distinct valid orders per date of the log.

    Counts are 0 when empty; repeated rows do not change them.
    """
    flagged = flag_user_actions(user_actions)
    users = flagged.groupBy("date", "user_id").agg(F.bool_or("valid").alias("paying")).groupBy("date").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.count_if("paying").alias("paying_users"),
    )
    orders = (
        flagged.filter("valid")
        .select("date", "order_id")
        .distinct()
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("valid_orders"))
    )
    return users.join(orders, "date", "left").select(
        "date",
        F.col("active_users").cast("bigint"),
        F.col("paying_users").cast("bigint"),
        F.coalesce("valid_orders", F.lit(0)).cast("bigint").alias("valid_orders"),
    )


def active_courier_days(courier_actions: DataFrame) -> DataFrame:
    """Distinct (courier_id, date, order_id) evidence of courier activity.

    A courier is active on a date with a ``deliver_order`` row, or an
    ``accept_order`` row for an order delivered at any time by anyone.
    Returns (courier_id, date, order_id) of the qualifying rows.
    """
    delivered = delivered_order_ids(courier_actions).withColumn("_delivered", F.lit(True))
    rows = courier_actions.filter(F.col("action").isin(ACCEPT_ORDER, DELIVER_ORDER)).withColumn(
        "date", day("time")
    )
    flagged = rows.join(delivered, "order_id", "left")
    return flagged.filter(
        (F.col("action") == DELIVER_ORDER) | F.coalesce(F.col("_delivered"), F.lit(False))
    ).select("courier_id", "date", "order_id")


def daily_active_couriers(courier_actions: DataFrame, user_actions: DataFrame) -> DataFrame:
    """Active couriers per date of the courier log, over all rows and over
    rows of never-cancelled orders only.  Both are 0 when none."""
    active = active_courier_days(courier_actions)
    cancelled = cancelled_order_ids(user_actions).withColumn("_cancelled", F.lit(True))
    per_day = (
        active.join(cancelled, "order_id", "left")
        .groupBy("date", "courier_id")
        .agg(F.bool_or(F.col("_cancelled").isNull()).alias("uncancelled"))
        .groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("active_couriers"),
            F.count_if("uncancelled").alias("active_couriers_uncancelled"),
        )
    )
    dates = courier_actions.select(day("time").alias("date")).distinct()
    return dates.join(per_day, "date", "left").select(
        "date",
        F.coalesce("active_couriers", F.lit(0)).cast("bigint").alias("active_couriers"),
        F.coalesce("active_couriers_uncancelled", F.lit(0)).cast("bigint").alias(
            "active_couriers_uncancelled"
        ),
    )


def active_couriers_per_day(courier_actions: DataFrame) -> DataFrame:
    """(date, active_couriers) over the given courier rows."""
    return (
        active_courier_days(courier_actions)
        .select("date", "courier_id")
        .distinct()
        .groupBy("date")
        .agg(F.count(F.lit(1)).cast("bigint").alias("active_couriers"))
    )


def new_per_day(events: DataFrame, key: str, out: str) -> DataFrame:
    """Number of entities first seen on each date: (date, ``out``)."""
    return (
        first_dates(events, key)
        .groupBy(F.col("first_date").alias("date"))
        .agg(F.count(F.lit(1)).cast("bigint").alias(out))
    )


def newcomers(user_actions: DataFrame, courier_actions: DataFrame) -> DataFrame:
    """Dates with a new user or courier: (date, new_users, new_couriers), 0 for the missing side."""
    users = new_per_day(user_actions, "user_id", "new_users")
    couriers = new_per_day(courier_actions, "courier_id", "new_couriers")
    return users.join(couriers, "date", "full").select(
        "date",
        F.coalesce("new_users", F.lit(0)).cast("bigint").alias("new_users"),
        F.coalesce("new_couriers", F.lit(0)).cast("bigint").alias("new_couriers"),
    )


def cumulative_audience(user_actions: DataFrame, courier_actions: DataFrame) -> DataFrame:
    """New and distinct-to-date users and couriers for every date in either log."""
    from deliverlens.operators.series import running_total

    dates = (
        user_actions.select(day("time").alias("date"))
        .union(courier_actions.select(day("time").alias("date")))
        .distinct()
    )
    daily = dates.join(newcomers(user_actions, courier_actions), "date", "left").select(
        "date",
        F.coalesce("new_users", F.lit(0)).cast("bigint").alias("new_users"),
        F.coalesce("new_couriers", F.lit(0)).cast("bigint").alias("new_couriers"),
    )
    out = running_total(daily, {"total_users": "new_users", "total_couriers": "new_couriers"}, ["date"])
    return out.select(
        "date",
        "new_users",
        "new_couriers",
        F.col("total_users").cast("bigint"),
        F.col("total_couriers").cast("bigint"),
    )
