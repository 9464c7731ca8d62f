"""Advertising campaign reports: acquisition cost, return, first-week check,
retention and payback.

Members are distinct (user_id, ads_campaign) pairs, so a user in two
campaigns counts in both.  Budgets meet per-campaign aggregates, so both
sides of that join are small; every join is left to Spark's own choice of
strategy, which broadcasts a side only after checking its size.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deliverlens.functions.dates import day
from deliverlens.functions.numeric import money_sum, percent, ratio
from deliverlens.operators.activity import first_dates
from deliverlens.operators.campaigns import buyers, campaign_members, members
from deliverlens.operators.cohorts import cohort_activity
from deliverlens.operators.orders import exclude_cancelled, order_totals, valid_creations
from deliverlens.operators.series import running_total
from deliverlens.plans.cohorts import paying_pairs
from deliverlens.sources.schemas import CREATE_ORDER

__all__ = [
    "campaign_members",
    "campaign_cac",
    "campaign_roi",
    "campaign_average_check",
    "campaign_retention",
    "campaign_payback",
    "campaign_payback_day",
    "campaign_summary",
    "campaign_incremental_revenue",
    "campaign_cohort_ltv",
]


def _budgets(campaign_budgets: DataFrame) -> DataFrame:
    return campaign_budgets.select("ads_campaign", "budget")


def campaign_cac(user_actions: DataFrame, campaign_users: DataFrame, campaign_budgets: DataFrame) -> DataFrame:
    """Budget over members with a valid creation, per budgeted campaign."""
    return (
        buyers(user_actions, campaign_users)
        .join(_budgets(campaign_budgets), "ads_campaign")
        .select("ads_campaign", ratio("budget", "buyers").alias("cac"))
        .orderBy(F.col("cac").desc_nulls_last(), "ads_campaign")
    )


def member_order_values(
    delivery_orders: DataFrame, products: DataFrame, user_actions: DataFrame, campaign_users: DataFrame
) -> DataFrame:
    """Distinct (ads_campaign, order_id) of members' valued, never-cancelled orders with their value."""
    return (
        paying_pairs(delivery_orders, products, user_actions)
        .join(members(campaign_users), "user_id")
        .select("ads_campaign", "order_id", "order_value")
        .distinct()
    )


def campaign_revenue(
    delivery_orders: DataFrame, products: DataFrame, user_actions: DataFrame, campaign_users: DataFrame
) -> DataFrame:
    """(ads_campaign, revenue) over members' distinct valued orders, each once."""
    return (
        member_order_values(delivery_orders, products, user_actions, campaign_users)
        .groupBy("ads_campaign")
        .agg(money_sum("order_value").alias("revenue"))
    )


def campaign_roi(
    delivery_orders: DataFrame,
    products: DataFrame,
    user_actions: DataFrame,
    campaign_users: DataFrame,
    campaign_budgets: DataFrame,
) -> DataFrame:
    """Return on spend, ``(revenue - budget) * 100 / budget``, over all history."""
    return (
        campaign_revenue(delivery_orders, products, user_actions, campaign_users)
        .join(_budgets(campaign_budgets), "ads_campaign")
        .select("ads_campaign", percent(F.col("revenue") - F.col("budget"), F.col("budget")).alias("roi"))
        .orderBy(F.col("roi").desc_nulls_last(), "ads_campaign")
    )


def campaign_average_check(
    delivery_orders: DataFrame,
    products: DataFrame,
    user_actions: DataFrame,
    campaign_users: DataFrame,
    start: dt.date | str = "2022-09-01",
    end: dt.date | str = "2022-09-08",
    window_days: int = 7,
) -> DataFrame:
    """Mean order value in each member's first week, averaged per campaign.

    A member's anchor is their earliest ``create_order`` time in
    ``[start, end)``, cancelled or not.  The week holds ``create_order``
    rows of never-cancelled valued orders in ``[anchor, anchor + window)``;
    repeated rows count again.  Member means are averaged unweighted and
    rounded once.  The anchor depends only on the user, so the range join
    is an equi-join on ``user_id`` against one anchor row per user.
    """
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    creates = user_actions.filter(F.col("action") == CREATE_ORDER)
    member_ids = members(campaign_users).select("user_id").distinct()
    anchors = (
        creates.filter((F.col("time") >= lo) & (F.col("time") < hi))
        .join(member_ids, "user_id", "left_semi")
        .groupBy("user_id")
        .agg(F.min("time").alias("anchor"))
    )
    values = exclude_cancelled(order_totals(delivery_orders, products), user_actions).select(
        "order_id", "order_value"
    )
    window_end = F.col("anchor") + F.make_dt_interval(F.lit(window_days))
    week = (
        creates.select("user_id", "order_id", "time")
        .join(anchors, "user_id")
        .filter((F.col("time") >= F.col("anchor")) & (F.col("time") < window_end))
        .join(values, "order_id")
    )
    per_user = week.groupBy("user_id").agg(
        F.try_divide(
            F.sum("order_value").cast("decimal(20,2)"), F.count(F.lit(1)).cast("decimal(20,2)")
        ).alias("member_mean")
    )
    return (
        per_user.join(members(campaign_users), "user_id")
        .groupBy("ads_campaign")
        .agg(F.round(F.avg("member_mean"), 2).cast("decimal(38,2)").alias("avg_check"))
        .orderBy(F.col("avg_check").desc_nulls_last(), "ads_campaign")
    )


def campaign_retention(
    user_actions: DataFrame, campaign_users: DataFrame, days: Sequence[int] = (0, 1, 7)
) -> DataFrame:
    """Retention on the chosen day offsets, per campaign and first-activity cohort."""
    act = cohort_activity(user_actions, members(campaign_users), ("ads_campaign",), days)
    return act.select(
        "ads_campaign", "start_date", "day_number", ratio("active_users", "cohort_size").alias("retention")
    ).orderBy("ads_campaign", "day_number", "start_date")


def campaign_payback_days(
    delivery_orders: DataFrame,
    products: DataFrame,
    user_actions: DataFrame,
    campaign_users: DataFrame,
    campaign_budgets: DataFrame,
) -> DataFrame:
    """Payback rows with the numeric ``day_number`` kept."""
    pairs = (
        paying_pairs(delivery_orders, products, user_actions)
        .join(members(campaign_users), "user_id")
        .join(first_dates(user_actions, "user_id"), "user_id")
        .withColumn("day_number", F.datediff("order_date", "first_date").cast("int"))
        .filter(F.col("day_number") >= 0)
    )
    payers = pairs.groupBy("ads_campaign").agg(F.count_distinct("user_id").alias("payers"))
    daily = pairs.groupBy("ads_campaign", "day_number").agg(money_sum("order_value").alias("revenue"))
    cum = running_total(daily, {"_cum": "revenue"}, ["day_number"], ["ads_campaign"])
    cac = buyers(user_actions, campaign_users).join(_budgets(campaign_budgets), "ads_campaign").select(
        "ads_campaign", ratio("budget", "buyers").alias("cac")
    )
    return (
        cum.join(payers, "ads_campaign")
        .join(cac, "ads_campaign", "left")
        .select(
            "ads_campaign",
            "day_number",
            F.concat(F.lit("Day "), F.col("day_number").cast("string")).alias("day"),
            ratio("_cum", "payers").alias("cumulative_arppu"),
            "cac",
        )
    )


def campaign_payback(
    delivery_orders: DataFrame,
    products: DataFrame,
    user_actions: DataFrame,
    campaign_users: DataFrame,
    campaign_budgets: DataFrame,
) -> DataFrame:
    """Cumulative revenue per paying member against CAC, by day since first activity."""
    rows = campaign_payback_days(delivery_orders, products, user_actions, campaign_users, campaign_budgets)
    return rows.orderBy("ads_campaign", "day_number").select("ads_campaign", "day", "cumulative_arppu", "cac")


def campaign_payback_day(
    delivery_orders: DataFrame,
    products: DataFrame,
    user_actions: DataFrame,
    campaign_users: DataFrame,
    campaign_budgets: DataFrame,
) -> DataFrame:
    """First day on which cumulative revenue per paying member reaches CAC, per campaign."""
    rows = campaign_payback_days(delivery_orders, products, user_actions, campaign_users, campaign_budgets)
    reached = F.col("cumulative_arppu") >= F.col("cac")
    return (
        rows.groupBy("ads_campaign")
        .agg(
            F.min(F.when(reached, F.col("day_number"))).cast("int").alias("payback_day"),
            F.max("day_number").cast("int").alias("last_day"),
            F.max_by("cumulative_arppu", "day_number").alias("last_arppu"),
            F.first("cac", ignorenulls=True).alias("cac"),
        )
        .orderBy("ads_campaign")
    )


def campaign_summary(
    delivery_orders: DataFrame,
    products: DataFrame,
    user_actions: DataFrame,
    campaign_users: DataFrame,
    campaign_budgets: DataFrame,
) -> DataFrame:
    """One row per budgeted campaign: members, buyers, revenue, CAC, ROI and first-week check."""
    member_counts = members(campaign_users).groupBy("ads_campaign").agg(
        F.count(F.lit(1)).cast("bigint").alias("members")
    )
    b = buyers(user_actions, campaign_users)
    rev = campaign_revenue(delivery_orders, products, user_actions, campaign_users)
    cac = campaign_cac(user_actions, campaign_users, campaign_budgets)
    roi = campaign_roi(delivery_orders, products, user_actions, campaign_users, campaign_budgets)
    check = campaign_average_check(delivery_orders, products, user_actions, campaign_users)
    return (
        campaign_budgets.select("ads_campaign", F.col("budget").cast("decimal(38,2)").alias("budget"))
        .join(member_counts, "ads_campaign", "left")
        .join(b, "ads_campaign", "left")
        .join(rev, "ads_campaign", "left")
        .join(cac, "ads_campaign", "left")
        .join(roi, "ads_campaign", "left")
        .join(check, "ads_campaign", "left")
        .select(
            "ads_campaign",
            "budget",
            F.coalesce("members", F.lit(0)).cast("bigint").alias("members"),
            F.coalesce("buyers", F.lit(0)).cast("bigint").alias("buyers"),
            "revenue",
            "cac",
            "roi",
            "avg_check",
        )
        .orderBy("ads_campaign")
    )


def campaign_cohort_ltv(
    delivery_orders: DataFrame,
    products: DataFrame,
    user_actions: DataFrame,
    campaign_users: DataFrame,
    horizons: Sequence[int] = (7, 14, 30),
) -> DataFrame:
    """Revenue per member within the first ``h`` days, per campaign and first-activity week.

    Members are grouped by the Monday of the week of their first row in
    the customer log (members with no dated row have no cohort).  For
    each horizon ``h`` the report sums the values of members' valued,
    never-cancelled orders created on days ``0 .. h-1`` after the
    member's first activity, and counts the members with such an order.
    Comparing the same horizon across cohorts puts campaigns of
    different ages on one footing.

    Paid orders past the longest horizon are dropped first; the rest are
    reduced to one row per (campaign, week, member, day number) before
    the horizons are applied, so one aggregation yields both revenue and
    paying members.  The horizon grid is an ``explode`` of the parameter
    over the (campaign, week) rows.
    """
    spans = F.array(*[F.lit(int(h)) for h in horizons])
    cohorts = (
        members(campaign_users)
        .filter(F.col("ads_campaign").isNotNull())
        .join(first_dates(user_actions, "user_id").filter(F.col("first_date").isNotNull()), "user_id")
        .withColumn("cohort_week", F.trunc("first_date", "week"))
    )
    sizes = cohorts.groupBy("ads_campaign", "cohort_week").agg(F.count(F.lit(1)).cast("bigint").alias("members"))
    paid = (
        paying_pairs(delivery_orders, products, user_actions)
        .join(cohorts, "user_id")
        .withColumn("day_number", F.datediff("order_date", "first_date"))
        .filter(F.col("day_number") >= 0)
    )
    keys = ["ads_campaign", "cohort_week"]
    within = (
        paid.filter(F.col("day_number") < max(int(h) for h in horizons))
        .groupBy(*keys, "user_id", "day_number")
        .agg(F.sum("order_value").alias("revenue"))
        .select(*keys, "user_id", "day_number", "revenue", F.explode(spans).alias("horizon_days"))
        .filter(F.col("day_number") < F.col("horizon_days"))
        .groupBy(*keys, "horizon_days")
        .agg(F.sum("revenue").alias("_revenue"), F.count_distinct("user_id").alias("_payers"))
    )
    grid = sizes.select(*keys, "members", F.explode(spans).alias("horizon_days"))
    return (
        grid.join(within, [*keys, "horizon_days"], "left")
        .select(
            *keys,
            F.col("horizon_days").cast("int").alias("horizon_days"),
            "members",
            F.coalesce("_payers", F.lit(0)).cast("bigint").alias("paying_members"),
            F.coalesce("_revenue", F.lit(0)).cast("decimal(38,2)").alias("revenue"),
            ratio(F.coalesce("_revenue", F.lit(0)), "members").alias("revenue_per_member"),
        )
        .orderBy(*keys, "horizon_days")
    )


def campaign_incremental_revenue(
    delivery_orders: DataFrame,
    products: DataFrame,
    user_actions: DataFrame,
    campaign_users: DataFrame,
    campaign_budgets: DataFrame,
) -> DataFrame:
    """Revenue each campaign brought beyond what comparable outsiders spent.

    Every member is expected to spend as much as the mean user outside all
    campaigns whose first activity fell on the same date; members without
    such a counterpart are left out.  ``incremental_roi`` is the percent of
    the budget that the additional revenue earned on top of it.
    """
    pairs = valid_creations(user_actions).select("user_id", "order_id").distinct()
    spend = pairs.join(order_totals(delivery_orders, products), "order_id").groupBy("user_id").agg(
        F.sum("order_value").alias("spend")
    )
    users = (
        user_actions.groupBy("user_id")
        .agg(F.min(day("time")).alias("cohort"))
        .join(spend, "user_id", "left")
        .select("user_id", "cohort", F.coalesce("spend", F.lit(0)).cast("decimal(28,2)").alias("spend"))
    )
    outsiders = (
        users.join(campaign_users, "user_id", "left_anti")
        .groupBy("cohort")
        .agg(F.sum("spend").cast("decimal(24,2)").alias("_spent"), F.count(F.lit(1)).cast("decimal(12,0)").alias("_users"))
    )
    cohorts = (
        campaign_users.select("ads_campaign", "user_id")
        .distinct()
        .join(users, "user_id")
        .groupBy("ads_campaign", "cohort")
        .agg(F.count(F.lit(1)).alias("members"), F.sum("spend").alias("revenue"))
    )
    # Means and products keep 16 places, so only the end result is rounded to what is reported.
    expected = F.sum(F.col("members").cast("decimal(9,0)") * (F.col("_spent") / F.col("_users")).cast("decimal(28,16)"))
    totals = (
        cohorts.join(outsiders, "cohort")
        .groupBy("ads_campaign")
        .agg(
            F.sum("members").alias("members"),
            money_sum("revenue").alias("revenue"),
            F.round(F.round(expected, 10), 2).cast("decimal(38,2)").alias("expected_revenue"),
        )
        .withColumn("incremental_revenue", (F.col("revenue") - F.col("expected_revenue")).cast("decimal(38,2)"))
    )
    budgets = campaign_budgets.select("ads_campaign", "budget")
    return (
        totals.join(budgets, "ads_campaign", "left")
        .withColumn("incremental_roi", percent(F.col("incremental_revenue") - F.col("budget"), F.col("budget")))
        .drop("budget")
        .orderBy("ads_campaign")
    )
