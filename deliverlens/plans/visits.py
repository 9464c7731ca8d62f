"""Customers over time: visits to the shop, and when buyers come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deliverlens.functions.dates import day, hour_start, micros_between
from deliverlens.operators.campaigns import members
from deliverlens.operators.orders import valid_creations, with_cancelled_flag
from deliverlens.sources.schemas import CANCEL_ORDER, CREATE_ORDER


def with_visits(events: DataFrame, gap_minutes: int) -> DataFrame:
    """``events`` (``user_id``, ``time`` and more) with ``started``, when the visit of each began.

    A visit begins where a user's previous event is ``gap_minutes`` or more
    ago.  Events are ordered within one clock hour of one user only: the last
    event and the last beginning of the hours before are handed on, so an
    account with a large share of the log is spread over many tasks.
    """
    hour = ["user_id", "hour"]
    events = events.withColumn("hour", hour_start("time"))
    within = Window.partitionBy(*hour).orderBy("time")
    earlier = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    last = events.groupBy(*hour).agg(F.max("time").alias("last")).select(*hour, F.max("last").over(earlier).alias("before"))
    times = events.select(*hour, "time").distinct().withColumn("previous", F.lag("time").over(within)).join(last, hour)
    previous = F.coalesce("previous", "before")
    begins = previous.isNull() | (micros_between(previous, F.col("time")) >= gap_minutes * 60_000_000)
    times = times.select(*hour, "time", F.when(begins, F.col("time")).alias("begin"))
    first = times.groupBy(*hour).agg(F.max("begin").alias("begin")).select(*hour, F.max("begin").over(earlier).alias("handed_on"))
    started = F.coalesce(F.max("begin").over(within), "handed_on")
    times = times.join(first, hour).select("user_id", "time", started.alias("started"))
    return events.drop("hour").join(times, ["user_id", "time"])


def shopping_sessions(user_actions: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each customer's visits: what they ordered, cancelled, ordered again after that, or left.

    ``created`` and ``cancelled`` count orders with such an event in the visit.
    A cancelled order is ``replaced`` if the visit later has the creation of
    an order that nobody ever cancels, and ``lost`` otherwise.
    """
    flagged = with_cancelled_flag(user_actions, user_actions, "dropped")
    is_ = lambda action: F.col("action") == action
    orders = with_visits(flagged, gap_minutes).groupBy("user_id", "started", "order_id").agg(
        F.max("time").alias("last"), F.bool_or(is_(CREATE_ORDER)).alias("created"),
        F.min(F.when(is_(CANCEL_ORDER), F.col("time"))).alias("cancelled_at"),
        F.max(F.when(is_(CREATE_ORDER) & ~F.col("dropped"), F.col("time"))).alias("kept_at"),
    )
    kept = F.max("kept_at").over(Window.partitionBy("user_id", "started"))
    visits = orders.withColumn("kept_at", kept).groupBy("user_id", "started").agg(
        F.max("last").alias("ended"), F.count_if("created").alias("created"), F.count("cancelled_at").alias("cancelled"),
        F.count_if(F.col("kept_at") > F.col("cancelled_at")).alias("replaced"),
    )
    return visits.select("user_id", "started", "ended", "created", "cancelled", "replaced", (F.col("cancelled") - F.col("replaced")).alias("lost"))


def reorder_survival(user_actions: DataFrame, campaign_users: DataFrame) -> DataFrame:
    """Share of buyers without a second order, by days since the first, per campaign.

    The Kaplan-Meier estimate: buyers who haven't come back count as being at
    risk for as long as the log has followed them, and no longer.  Members of
    several campaigns count in each, buyers in none under a NULL campaign.
    """
    placed = valid_creations(user_actions).groupBy("user_id", "order_id").agg(F.min("time").alias("time"))
    # The filter on the row number keeps two rows per user before the shuffle already.
    turn = F.row_number().over(Window.partitionBy("user_id").orderBy("time", "order_id"))
    firsts = placed.withColumn("turn", turn).filter(F.col("turn") <= 2).groupBy("user_id").agg(
        day(F.min("time")).alias("first"), day(F.max(F.when(F.col("turn") == 2, F.col("time")))).alias("second")
    )
    last = day(F.lit(user_actions.filter(F.col("action") == CREATE_ORDER).agg(F.max("time")).first()[0]).cast("timestamp_ntz"))
    buyers = firsts.join(members(campaign_users), "user_id", "left").select(
        "ads_campaign", F.datediff(F.coalesce("second", last), "first").alias("day"), F.col("second").isNotNull().cast("bigint").alias("back")
    )
    # From here on there is one row per campaign and day.
    days = buyers.groupBy("ads_campaign", "day").agg(F.count(F.lit(1)).alias("left"), F.sum("back").alias("returned"))
    still = Window.partitionBy("ads_campaign").orderBy(F.desc("day"))
    returns = days.withColumn("at_risk", F.sum("left").over(still)).filter(F.col("returned") > 0)
    stayed = F.collect_list(1 - F.col("returned") / F.col("at_risk")).over(Window.partitionBy("ads_campaign").orderBy("day"))
    return returns.select("ads_campaign", "day", "at_risk", "returned", F.aggregate(stayed, F.lit(1.0), lambda all_, one: all_ * one).alias("not_returned"))
