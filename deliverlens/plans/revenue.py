"""Revenue and unit-economics reports.

Revenue is the catalogue price summed over basket elements of orders
that are never cancelled, dated by the order's creation time; user
counts are dated by the customer log.  The reports differ in which
elements count:

* *with event* -- only orders that also have a ``create_order`` row
  (``daily_revenue`` and the unit-economics reports); a date with
  elements but nothing priced has NULL revenue;
* *priced* -- every known element (``new_user_revenue``, weekday and
  profit reports); dates exist only where something is priced;
* *all elements* -- unknown ids kept with NULL price
  (``product_revenue_share``).

Baskets are exploded and counted per (date, product) before the
catalogue join, so the expensive part is one map-side aggregation over
the orders plus the order-status join on ``order_id``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deliverlens.functions.dates import day, iso_weekday, weekday_name
from deliverlens.functions.numeric import money_sum, percent, ratio
from deliverlens.operators.activity import first_dates, user_days
from deliverlens.operators.orders import (
    created_order_ids,
    exclude_cancelled,
    flag_user_actions,
    order_totals,
    priced,
    unit_counts,
    valid_creations,
    valid_orders,
)
from deliverlens.operators.series import collapse_long_tail, period_change, running_total
from deliverlens.sources.schemas import CANCEL_ORDER, CREATE_ORDER


def _dated_valid_orders(delivery_orders: DataFrame, user_actions: DataFrame) -> DataFrame:
    """Never-cancelled orders with ``date`` and a ``created`` flag."""
    created = created_order_ids(user_actions).withColumn("created", F.lit(True))
    return (
        valid_orders(delivery_orders, user_actions)
        .join(created, "order_id", "left")
        .select(
            "order_id",
            "product_ids",
            day("creation_time").alias("date"),
            F.coalesce("created", F.lit(False)).alias("created"),
        )
    )


def revenue_with_event(
    delivery_orders: DataFrame, products: DataFrame, user_actions: DataFrame
) -> DataFrame:
    """(date, revenue): dates with an element of a never-cancelled order.

    Revenue sums known prices over elements of orders that have a
    ``create_order`` row; NULL when nothing is priced.
    """
    units = unit_counts(_dated_valid_orders(delivery_orders, user_actions), ("date", "created"))
    return (
        priced(units, products, "left")
        .groupBy("date")
        .agg(money_sum(F.when(F.col("created"), F.col("value"))).alias("revenue"))
    )


def revenue_priced(
    delivery_orders: DataFrame, products: DataFrame, user_actions: DataFrame
) -> DataFrame:
    """(date, revenue) over known elements of never-cancelled orders; only priced dates."""
    orders = valid_orders(delivery_orders, user_actions).withColumn("date", day("creation_time"))
    units = unit_counts(orders, ("date",))
    return priced(units, products, "inner").groupBy("date").agg(money_sum("value").alias("revenue"))


def daily_revenue(delivery_orders: DataFrame, products: DataFrame, user_actions: DataFrame) -> DataFrame:
    """Daily revenue, its running total and percent change from the previous row."""
    daily = revenue_with_event(delivery_orders, products, user_actions)
    out = running_total(daily, {"total_revenue": "revenue"}, ["date"])
    out = period_change(out, {"revenue_change": "revenue"}, ["date"])
    return out.select(
        "date",
        "revenue",
        F.col("total_revenue").cast("decimal(38,2)"),
        "revenue_change",
    ).orderBy("date")


def daily_unit_economics(
    delivery_orders: DataFrame, products: DataFrame, user_actions: DataFrame
) -> DataFrame:
    """Revenue per active user (arpu), paying user (arppu) and valid order (aov) per date."""
    from deliverlens.operators.activity import daily_user_activity

    daily = revenue_with_event(delivery_orders, products, user_actions)
    activity = daily_user_activity(user_actions)
    return (
        daily.join(activity, "date", "left")
        .select(
            "date",
            ratio("revenue", "active_users").alias("arpu"),
            ratio("revenue", "paying_users").alias("arppu"),
            ratio("revenue", "valid_orders").alias("aov"),
        )
        .orderBy("date")
    )


def running_unit_economics(
    delivery_orders: DataFrame, products: DataFrame, user_actions: DataFrame
) -> DataFrame:
    """Cumulative arpu, arppu and aov: running revenue over running new users,
    new paying users and valid orders, summed over report rows only."""
    from deliverlens.operators.activity import user_first_seen

    daily = revenue_with_event(delivery_orders, products, user_actions)
    firsts = user_first_seen(user_actions)
    new_users = firsts.groupBy(F.col("first_date").alias("date")).agg(F.count(F.lit(1)).alias("new_users"))
    new_payers = (
        firsts.filter(F.col("first_valid_date").isNotNull())
        .groupBy(F.col("first_valid_date").alias("date"))
        .agg(F.count(F.lit(1)).alias("new_paying_users"))
    )
    orders = (
        valid_creations(user_actions)
        .select("date", "order_id")
        .distinct()
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    rows = (
        daily.join(new_users, "date", "left")
        .join(new_payers, "date", "left")
        .join(orders, "date", "left")
    )
    rows = running_total(
        rows,
        {
            "run_revenue": "revenue",
            "run_users": "new_users",
            "run_payers": "new_paying_users",
            "run_orders": "orders",
        },
        ["date"],
    )
    return rows.select(
        "date",
        ratio("run_revenue", "run_users").alias("running_arpu"),
        ratio("run_revenue", "run_payers").alias("running_arppu"),
        ratio("run_revenue", "run_orders").alias("running_aov"),
    ).orderBy("date")


def weekday_unit_economics(
    delivery_orders: DataFrame,
    products: DataFrame,
    user_actions: DataFrame,
    start: dt.date | str = "2022-08-26",
    end: dt.date | str = "2022-09-08",
    occurrences: int = 2,
) -> DataFrame:
    """arpu, arppu and aov by ISO weekday over the inclusive range [start, end].

    Only weekdays with exactly ``occurrences`` revenue dates have a row;
    users, payers and orders are distinct over those dates together.
    """
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    in_range = delivery_orders.filter(day("creation_time").between(lo, hi))
    daily = revenue_priced(in_range, products, user_actions)
    weekdays = (
        daily.withColumn("weekday_number", iso_weekday("date"))
        .groupBy("weekday_number")
        .agg(
            F.count(F.lit(1)).alias("n_dates"),
            money_sum("revenue").alias("revenue"),
            F.collect_set("date").alias("dates"),
        )
        .filter(F.col("n_dates") == occurrences)
    )
    # The qualifying dates: at most 7 x occurrences rows, so broadcasting is safe.
    chosen = F.broadcast(weekdays.select("weekday_number", F.explode("dates").alias("date")))
    # Cancellations are looked up in the whole log; only the activity is range-filtered.
    flagged = flag_user_actions(user_actions).filter(F.col("date").between(lo, hi))
    per_user = (
        flagged.join(chosen, "date")
        .groupBy("weekday_number", "user_id")
        .agg(F.bool_or("valid").alias("paying"))
        .groupBy("weekday_number")
        .agg(F.count(F.lit(1)).alias("users"), F.count_if("paying").alias("payers"))
    )
    per_order = (
        flagged.filter("valid")
        .join(chosen, "date")
        .select("weekday_number", "order_id")
        .distinct()
        .groupBy("weekday_number")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    return (
        weekdays.join(per_user, "weekday_number", "left")
        .join(per_order, "weekday_number", "left")
        .join(chosen.groupBy("weekday_number").agg(F.min("date").alias("any_date")), "weekday_number")
        .select(
            weekday_name("any_date").alias("weekday"),
            F.col("weekday_number").cast("int"),
            ratio("revenue", "users").alias("arpu"),
            ratio("revenue", "payers").alias("arppu"),
            ratio("revenue", "orders").alias("aov"),
        )
        .orderBy("weekday_number")
    )


def new_user_revenue(delivery_orders: DataFrame, products: DataFrame, user_actions: DataFrame) -> DataFrame:
    """Daily revenue and the part from orders placed on the customer's first day.

    Each ``create_order`` row of a never-cancelled order whose customer
    was first seen on the order's creation date adds the order's value,
    so a repeated row adds it again.
    """
    values = exclude_cancelled(order_totals(delivery_orders, products), user_actions).join(
        delivery_orders.select("order_id", day("creation_time").alias("date")), "order_id"
    )
    revenue = values.groupBy("date").agg(money_sum("order_value").alias("revenue"))
    creates = user_actions.filter(F.col("action") == "create_order").select("user_id", "order_id")
    firsts = first_dates(user_actions, "user_id")
    new_rev = (
        creates.join(values, "order_id")
        .groupBy("user_id", "date")
        .agg(F.sum("order_value").alias("order_value"))
        .join(firsts, "user_id")
        .filter(F.col("first_date") == F.col("date"))
        .groupBy("date")
        .agg(money_sum("order_value").alias("new_users_revenue"))
    )
    return (
        revenue.join(new_rev, "date", "left")
        .select(
            "date",
            "revenue",
            "new_users_revenue",
            percent("new_users_revenue", "revenue").alias("new_users_revenue_share"),
            percent(F.col("revenue") - F.col("new_users_revenue"), F.col("revenue")).alias(
                "old_users_revenue_share"
            ),
        )
        .orderBy("date")
    )


def product_revenue_share(
    delivery_orders: DataFrame,
    products: DataFrame,
    user_actions: DataFrame,
    min_share: float = 0.5,
    other_label: str = "OTHER",
) -> DataFrame:
    """Share of all-time revenue by product name, merging the tail into ``other_label``.

    Names are grouped exactly as stored; unknown ids form a NULL-name
    group that always merges into the tail.
    """
    units = unit_counts(valid_orders(delivery_orders, user_actions), ())
    by_name = (
        priced(units, products, "left")
        .groupBy(F.col("name").alias("product_name"))
        .agg(money_sum("value").alias("revenue"))
    )
    out = collapse_long_tail(
        by_name,
        "product_name",
        "revenue",
        min_share,
        other_label,
        share_col="share_in_revenue",
        always_other=F.col("product_name").isNull(),
    )
    return out.select("product_name", "revenue", "share_in_revenue").orderBy(
        F.col("revenue").desc_nulls_last(), F.col("product_name").asc_nulls_last()
    )


def revenue_variant_reconciliation(
    delivery_orders: DataFrame, products: DataFrame, user_actions: DataFrame
) -> DataFrame:
    """Per creation date, revenue with and without the ``create_order`` requirement,
    their difference, unknown units and never-created orders that have elements."""
    orders = _dated_valid_orders(delivery_orders, user_actions)
    units = priced(unit_counts(orders, ("date", "created")), products, "left")
    sums = units.groupBy("date").agg(
        money_sum(F.when(F.col("created"), F.col("value"))).alias("revenue_with_event"),
        money_sum("value").alias("revenue_priced"),
        F.sum(F.when(F.col("known").isNull(), F.col("units")).otherwise(0)).cast("bigint").alias(
            "unknown_units"
        ),
    )
    missing = (
        orders.filter(~F.col("created") & (F.size("product_ids") > 0))
        .groupBy("date")
        .agg(F.count(F.lit(1)).cast("bigint").alias("orders_without_event"))
    )
    return (
        sums.join(missing, "date", "left")
        .select(
            "date",
            "revenue_with_event",
            "revenue_priced",
            (F.coalesce("revenue_priced", F.lit(0)) - F.coalesce("revenue_with_event", F.lit(0)))
            .cast("decimal(38,2)")
            .alias("difference"),
            "unknown_units",
            F.coalesce("orders_without_event", F.lit(0)).cast("bigint").alias("orders_without_event"),
        )
        .orderBy("date")
    )


def product_revenue(delivery_orders: DataFrame, products: DataFrame, user_actions: DataFrame) -> DataFrame:
    """All-time units, orders and revenue per product id of never-cancelled orders."""
    per_order = unit_counts(valid_orders(delivery_orders, user_actions), ("order_id",))
    per_product = per_order.groupBy("product_id").agg(
        F.sum("units").cast("bigint").alias("units"), F.count(F.lit(1)).cast("bigint").alias("orders")
    )
    return per_product.join(products.select("product_id", "name", "price"), "product_id", "left").select(
        "product_id",
        "name",
        F.col("price").cast("decimal(38,2)").alias("price"),
        "units",
        "orders",
        (F.col("units") * F.col("price")).cast("decimal(38,2)").alias("revenue"),
    )


def product_daily_sales(delivery_orders: DataFrame, products: DataFrame, user_actions: DataFrame) -> DataFrame:
    """Units, distinct orders and revenue per (date, product name) of never-cancelled orders."""
    orders = valid_orders(delivery_orders, user_actions).withColumn("date", day("creation_time"))
    per_order = priced(unit_counts(orders, ("date", "order_id")), products, "inner")
    per_name_order = per_order.groupBy("date", F.col("name").alias("product_name"), "order_id").agg(
        F.sum("units").alias("units"), F.sum("value").alias("value")
    )
    return per_name_order.groupBy("date", "product_name").agg(
        F.sum("units").cast("bigint").alias("units"),
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        money_sum("value").alias("revenue"),
    )


def late_cancellation_impact(
    delivery_orders: DataFrame, products: DataFrame, user_actions: DataFrame
) -> DataFrame:
    """Revenue a dashboard first reported per creation date, and what later cancellations took back.

    A report run at the end of a day knows only the cancellations made
    by then.  Over orders of ``delivery_orders`` that have a
    ``create_order`` row, dated by ``creation_time``:

    * ``first_reported_*`` -- orders with no cancellation by the end of
      their creation day, i.e. never cancelled or cancelled on a later
      calendar day;
    * ``late_cancelled_*`` -- orders whose first cancellation falls on a
      later calendar day than their creation;
    * ``final_revenue`` -- never-cancelled orders, the figure
      ``daily_revenue`` reports once every cancellation has arrived.

    A ``cancel_order`` row without a time counts as known at once.
    Revenue sums known prices (NULL when nothing is priced);
    ``late_cancelled_revenue`` is 0 when something is priced but nothing
    priced was cancelled late, and ``restated_share`` is that amount as
    percent of the first reported revenue.  Rows: dates with at least one first-reported
    order.  The log is reduced to one status row per order before it
    meets the orders, and baskets are counted per (date, state, product)
    before the catalogue join.
    """
    status = user_actions.groupBy("order_id").agg(
        F.bool_or(F.col("action") == CREATE_ORDER).alias("created"),
        F.bool_or(F.col("action") == CANCEL_ORDER).alias("cancelled"),
        F.min(F.when(F.col("action") == CANCEL_ORDER, F.col("time"))).alias("cancelled_at"),
    )
    late = F.col("cancelled_at").isNotNull() & (day("cancelled_at") > F.col("date"))
    orders = (
        delivery_orders.select("order_id", "product_ids", day("creation_time").alias("date"))
        .join(status.filter("created"), "order_id")
        .withColumn(
            "state",
            F.when(~F.col("cancelled"), F.lit("kept")).when(F.coalesce(late, F.lit(False)), F.lit("late")),
        )
        .filter(F.col("state").isNotNull())
    )
    counts = orders.select("date", "order_id", "state").distinct().groupBy("date").agg(
        F.count(F.lit(1)).cast("bigint").alias("first_reported_orders"),
        F.count_if(F.col("state") == "late").cast("bigint").alias("late_cancelled_orders"),
    )
    values = (
        priced(unit_counts(orders, ("date", "state")), products, "inner")
        .groupBy("date")
        .agg(
            money_sum("value").alias("first_reported_revenue"),
            money_sum(F.when(F.col("state") == "kept", F.col("value"))).alias("final_revenue"),
            money_sum(F.when(F.col("state") == "late", F.col("value"))).alias("_late"),
        )
    )
    late_revenue = F.when(F.col("first_reported_revenue").isNotNull(), F.coalesce("_late", F.lit(0))).cast(
        "decimal(38,2)"
    )
    return (
        counts.join(values, "date", "left")
        .withColumn("late_cancelled_revenue", late_revenue)
        .select(
            "date",
            "first_reported_orders",
            "late_cancelled_orders",
            "first_reported_revenue",
            "final_revenue",
            "late_cancelled_revenue",
            percent("late_cancelled_revenue", "first_reported_revenue").alias("restated_share"),
        )
        .orderBy(F.col("date").asc_nulls_first())
    )


def product_repeat_rate(
    delivery_orders: DataFrame, products: DataFrame, user_actions: DataFrame, window_days: int = 30
) -> DataFrame:
    """Per product: buyers, and the share who ordered it again within ``window_days`` of their first order of it.

    Orders count when a user's ``create_order`` row names them and they
    are never cancelled; orders without a creation time are ignored.  A
    product counts once per order however often the basket lists it.  A
    buyer *repeats* when at least two distinct orders of theirs with the
    product were created from their first such order up to
    ``window_days`` days after it.  Unknown product ids are kept with a
    NULL name.  Rows are reduced to (user, product, order) before the
    per-buyer first order is found, and the join back is keyed by user
    and product, so one very active user is spread over the products
    they bought.
    """
    pairs = valid_creations(user_actions).select("user_id", "order_id").distinct()
    bought = (
        delivery_orders.filter(F.col("creation_time").isNotNull())
        .join(pairs, "order_id")
        .select(
            "user_id",
            "order_id",
            "creation_time",
            F.explode(F.array_distinct("product_ids")).alias("product_id"),
        )
        .groupBy("user_id", "product_id", "order_id")
        .agg(F.min("creation_time").alias("t"))
    )
    firsts = bought.groupBy("user_id", "product_id").agg(F.min("t").alias("_first"))
    within = F.col("t") <= F.col("_first") + F.make_interval(days=F.lit(window_days))
    buyers = (
        bought.join(firsts, ["user_id", "product_id"])
        .groupBy("user_id", "product_id")
        .agg(F.count_if(within).alias("_orders"))
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("buyers"),
            F.count_if(F.col("_orders") >= 2).cast("bigint").alias("repeat_buyers"),
        )
    )
    return (
        buyers.join(products.select("product_id", "name"), "product_id", "left")
        .select(
            "product_id",
            F.col("name").alias("product_name"),
            "buyers",
            "repeat_buyers",
            percent("repeat_buyers", "buyers").alias("repeat_rate"),
        )
        .orderBy(F.col("product_id").asc_nulls_first())
    )
