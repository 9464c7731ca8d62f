"""Operations reports: courier load, delivery times and order load by hour."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deliverlens.functions.dates import day, hour_start, iso_weekday, micros_between, minutes_between
from deliverlens.functions.numeric import money_sum, percent, ratio
from deliverlens.operators.activity import active_couriers_per_day, daily_user_activity
from deliverlens.operators.durations import order_delivery_duration
from deliverlens.operators.series import with_grand_total
from deliverlens.operators.orders import (
    exclude_cancelled,
    order_flags,
    order_status,
    priced,
    unit_counts,
    valid_orders,
    with_cancelled_flag,
)
from deliverlens.sources.schemas import ACCEPT_ORDER, CANCEL_ORDER, DELIVER_ORDER
from deliverlens.sources.sinks import scratch_dir

_MICROS_PER_MINUTE = 60_000_000


def mean_minutes(micros: str, scale: int) -> F.Column:
    """Exact mean of microsecond durations in minutes, rounded half away from zero."""
    total = F.sum(F.col(micros).cast("decimal(38,0)"))
    n = F.count(micros) * F.lit(_MICROS_PER_MINUTE)
    return ratio(total, n, scale)


def courier_load(
    delivery_orders: DataFrame, user_actions: DataFrame, courier_actions: DataFrame
) -> DataFrame:
    """Per date of the customer log: paying users and orders per active courier.

    Courier activity counts only rows of never-cancelled orders.
    """
    payers = daily_user_activity(user_actions).select("date", "paying_users")
    orders = (
        valid_orders(delivery_orders, user_actions)
        .groupBy(day("creation_time").alias("date"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    couriers = active_couriers_per_day(exclude_cancelled(courier_actions, user_actions))
    return (
        payers.join(orders, "date", "left")
        .join(couriers, "date", "left")
        .select(
            "date",
            ratio("paying_users", "active_couriers").alias("users_per_courier"),
            ratio(F.coalesce("orders", F.lit(0)), F.col("active_couriers")).alias("orders_per_courier"),
        )
        .orderBy("date")
    )


def delivery_time(courier_actions: DataFrame, user_actions: DataFrame) -> DataFrame:
    """Mean minutes from first acceptance to last delivery of never-cancelled
    orders, per acceptance date; orders never accepted form a NULL-date row."""
    durations = exclude_cancelled(order_delivery_duration(courier_actions), user_actions)
    return (
        durations.groupBy(F.col("accept_date").alias("date"))
        .agg(mean_minutes("micros", 0).cast("int").alias("minutes_to_deliver"))
        .orderBy(F.col("date").asc_nulls_last())
    )


def hourly_load_delivered(
    delivery_orders: DataFrame, user_actions: DataFrame, courier_actions: DataFrame
) -> DataFrame:
    """Delivered and cancelled orders and the cancel rate by hour of creation,
    pooled over all dates; the flags are independent of each other."""
    status = order_status(delivery_orders, user_actions, courier_actions)
    hours = delivery_orders.select("order_id", F.hour("creation_time").alias("hour"))
    return (
        hours.join(status, "order_id")
        .groupBy("hour")
        .agg(
            F.count_if("delivered").cast("bigint").alias("successful_orders"),
            F.count_if("cancelled").cast("bigint").alias("canceled_orders"),
            F.count_if("created").alias("_created"),
        )
        .select(
            F.col("hour").cast("int"),
            "successful_orders",
            "canceled_orders",
            ratio("canceled_orders", "_created", 3).alias("cancel_rate"),
        )
        .orderBy("hour")
    )


def hourly_load_uncancelled(delivery_orders: DataFrame, user_actions: DataFrame) -> DataFrame:
    """Non-cancelled and cancelled orders by hour of creation; hours without a
    non-cancelled order are absent and zero cancellations are NULL."""
    flagged = with_cancelled_flag(delivery_orders.select("order_id", "creation_time"), user_actions)
    per_hour = flagged.groupBy(F.hour("creation_time").alias("hour")).agg(
        F.count_if(~F.col("cancelled")).cast("bigint").alias("successful_orders"),
        F.count_if("cancelled").cast("bigint").alias("_cancelled"),
    )
    canceled = F.when(F.col("_cancelled") > 0, F.col("_cancelled"))
    return (
        per_hour.filter(F.col("successful_orders") > 0)
        .select(
            F.col("hour").cast("int"),
            "successful_orders",
            canceled.alias("canceled_orders"),
            ratio(canceled, F.col("successful_orders") + F.col("_cancelled"), 3).alias("cancel_rate"),
        )
        .orderBy("hour")
    )


def weekday_hour_load(delivery_orders: DataFrame, user_actions: DataFrame) -> DataFrame:
    """Orders, cancellations and cancel rate by ISO weekday and hour of creation."""
    flagged = with_cancelled_flag(delivery_orders.select("order_id", "creation_time"), user_actions)
    return (
        flagged.groupBy(
            iso_weekday(day("creation_time")).alias("weekday_number"), F.hour("creation_time").alias("hour")
        )
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("orders"),
            F.count_if("cancelled").cast("bigint").alias("cancelled"),
        )
        .select(
            F.col("weekday_number").cast("int"),
            F.col("hour").cast("int"),
            "orders",
            "cancelled",
            ratio("cancelled", "orders", 3).alias("cancel_rate"),
        )
        .orderBy("weekday_number", "hour")
    )


def courier_daily_stats(courier_actions: DataFrame, bonus_min: int = 5) -> DataFrame:
    """Per courier and date: accepted orders, deliveries, delivered orders,
    mean delivery minutes and bonus eligibility.

    Minutes run from the order's earliest acceptance by anyone to this
    courier's latest delivery that date.  Rows are reduced to
    (courier, date, order) before the per-order acceptance join, so a
    fleet account with a large share of rows is spread over its orders.
    """
    rows = courier_actions.withColumn("date", day("time"))
    per_order = rows.groupBy("courier_id", "date", "order_id").agg(
        F.count_if(F.col("action") == ACCEPT_ORDER).alias("n_accept"),
        F.count_if(F.col("action") == DELIVER_ORDER).alias("n_deliver"),
        F.max(F.when(F.col("action") == DELIVER_ORDER, F.col("time"))).alias("last_delivery"),
    )
    first_accept = (
        courier_actions.filter(F.col("action") == ACCEPT_ORDER)
        .groupBy("order_id")
        .agg(F.min("time").alias("first_accept"))
    )
    timed = per_order.join(first_accept, "order_id", "left").withColumn(
        "micros",
        F.when(F.col("n_deliver") > 0, micros_between("first_accept", "last_delivery")),
    )
    return timed.groupBy("courier_id", "date").agg(
        F.count_if(F.col("n_accept") > 0).cast("bigint").alias("accepted"),
        F.sum("n_deliver").cast("bigint").alias("deliveries"),
        F.count_if(F.col("n_deliver") > 0).cast("bigint").alias("delivered_orders"),
        mean_minutes("micros", 2).alias("mean_minutes"),
    ).withColumn("bonus", F.col("deliveries") >= bonus_min)


def basket_size_distribution(delivery_orders: DataFrame, user_actions: DataFrame) -> DataFrame:
    """Orders and cancelled orders per basket size (NULL basket as its own row)."""
    flagged = with_cancelled_flag(delivery_orders.select("order_id", "product_ids"), user_actions)
    size = F.when(F.col("product_ids").isNull(), F.lit(None)).otherwise(F.size("product_ids")).cast("int")
    return (
        flagged.groupBy(size.alias("basket_size"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("orders"),
            F.count_if("cancelled").cast("bigint").alias("cancelled"),
        )
        .orderBy(F.col("basket_size").asc_nulls_first())
    )


# Delay buckets: label and lower bound in seconds, in increasing order.
DELAY_BUCKETS = [
    ("0-5m", 0),
    ("5-20m", 5 * 60),
    ("20-60m", 20 * 60),
    ("1-24h", 60 * 60),
    (">=1d", 24 * 60 * 60),
]


def cancellation_delay_profile(delivery_orders: DataFrame, user_actions: DataFrame) -> DataFrame:
    """Orders by delay from creation to the earliest cancellation, bucketed."""
    cancels = (
        user_actions.filter(F.col("action") == CANCEL_ORDER)
        .groupBy("order_id")
        .agg(F.min("time").alias("cancelled_at"))
    )
    delays = delivery_orders.select("order_id", "creation_time").join(cancels, "order_id").select(
        micros_between("creation_time", "cancelled_at").alias("d")
    )
    bucket = F.when(F.col("d") < 0, F.lit("<0"))
    for label, lower in reversed(DELAY_BUCKETS):
        bucket = bucket.when(F.col("d") >= F.lit(lower * 1_000_000), F.lit(label))
    counts = delays.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).cast("bigint").alias("orders"))
    order = F.array(*[F.lit(b) for b in ["<0"] + [b for b, _ in DELAY_BUCKETS]])
    return (
        with_grand_total(counts, "orders", "_total")
        .select("bucket", "orders", percent("orders", "_total").alias("share"))
        .orderBy(F.array_position(order, F.col("bucket")))
    )


def order_funnel(delivery_orders: DataFrame, user_actions: DataFrame, courier_actions: DataFrame) -> DataFrame:
    """Per creation date: how many orders were accepted, delivered and cancelled.

    Each order of ``delivery_orders`` is counted once on the calendar
    date of its ``creation_time``.  ``accepted`` and ``delivered`` count
    orders with at least one ``accept_order`` / ``deliver_order`` row,
    ``cancelled`` those with a ``cancel_order`` row, and
    ``cancelled_after_accept`` those whose latest cancellation is later
    than their first acceptance, i.e. work a courier had already taken
    on.  Shares are percent of the date's orders, rounded half away from
    zero.  Both logs are reduced to one row per order before they meet
    the orders, so every shuffle moves at most one row per order and
    task.
    """
    courier = courier_actions.groupBy("order_id").agg(
        F.min(F.when(F.col("action") == ACCEPT_ORDER, F.col("time"))).alias("accepted_at"),
        F.bool_or(F.col("action") == DELIVER_ORDER).alias("delivered"),
    )
    cancels = (
        user_actions.filter(F.col("action") == CANCEL_ORDER)
        .groupBy("order_id")
        .agg(F.max("time").alias("cancelled_at"))
    )
    orders = (
        delivery_orders.select("order_id", day("creation_time").alias("date"))
        .join(courier, "order_id", "left")
        .join(cancels, "order_id", "left")
    )
    cancelled = F.col("cancelled_at").isNotNull()
    counts = orders.groupBy("date").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.count("accepted_at").cast("bigint").alias("accepted"),
        F.count_if(F.coalesce("delivered", F.lit(False))).cast("bigint").alias("delivered"),
        F.count_if(cancelled).cast("bigint").alias("cancelled"),
        F.count_if(F.col("cancelled_at") > F.col("accepted_at")).cast("bigint").alias("cancelled_after_accept"),
    )
    return counts.select(
        "date",
        "orders",
        "accepted",
        "delivered",
        "cancelled",
        "cancelled_after_accept",
        percent("accepted", "orders").alias("accepted_share"),
        percent("delivered", "orders").alias("delivered_share"),
        percent("cancelled", "orders").alias("cancelled_share"),
    ).orderBy(F.col("date").asc_nulls_first())


def carried_by_hour(carried: DataFrame) -> DataFrame:
    """Carrying intervals (``courier_id``, ``start``, ``end``) cut at clock hours.

    One row per courier, ``hour`` and piece start ``lo``: the latest end
    ``hi``, ``held``, the summed length of all pieces that start there, and
    ``busy``, the part up to ``hi`` that no earlier piece covers, both in
    microseconds.  That part begins at ``uncovered_from``.  Summed over a
    courier, ``busy`` is the length of the union.  Pieces are ordered within one minute of one courier only; what
    the earlier minutes of the hour cover is handed on as one time, so a
    fleet account with a large share of the rows is spread over many tasks.
    """
    last = F.floor(micros_between(hour_start("start"), "end") / F.lit(3_600_000_000)).cast("int")
    hours = F.transform(F.sequence(F.lit(0), last), lambda i: hour_start("start") + F.make_dt_interval(F.lit(0), i))
    keys = ["courier_id", "hour"]
    pieces = (
        carried.select("courier_id", "start", "end", F.explode(hours).alias("hour"))
        .select(
            *keys,
            F.greatest("start", "hour").alias("lo"),
            F.least("end", F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("hi"),
        )
        .filter(F.col("hi") > F.col("lo"))
        .groupBy(*keys, "lo")
        .agg(F.max("hi").alias("hi"), F.sum(micros_between("lo", "hi")).alias("held"))
        .withColumn("minute", F.minute("lo"))
    )
    earlier = Window.partitionBy(*keys).orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = (
        pieces.groupBy(*keys, "minute")
        .agg(F.max("hi").alias("_hi"))
        .select(*keys, "minute", F.max("_hi").over(earlier).alias("_earlier"))
    )
    before = Window.partitionBy(*keys, "minute").orderBy("lo").rowsBetween(Window.unboundedPreceding, -1)
    uncovered_from = F.greatest("lo", "_earlier", "_before")
    return (
        pieces.withColumn("_before", F.max("hi").over(before))
        .join(minutes, [*keys, "minute"])
        .withColumn("uncovered_from", uncovered_from)
        .select(*keys, "lo", "hi", "held", F.greatest(micros_between("uncovered_from", "hi"), F.lit(0)).alias("busy"), "uncovered_from")
    )


def courier_order_minutes_by_hour(courier_actions: DataFrame, user_actions: DataFrame) -> DataFrame:
    """Per hour of day: mean delivery minutes and orders in hand per busy courier.

    Never-cancelled orders only, pooled over all dates.  ``orders`` counts
    delivered orders by the hour of their first acceptance and
    ``mean_minutes`` is their mean time to the last delivery.  A courier has
    an order in hand from their own first acceptance to their own last
    delivery of it; ``orders_in_hand`` divides the time orders were in hand
    during the hour by the time couriers had at least one.  High values
    show the hours when couriers carry too much.
    """
    kept = exclude_cancelled(courier_actions, user_actions)
    delivered = (
        order_delivery_duration(kept)
        .filter(F.col("micros").isNotNull())
        .groupBy(F.hour("accepted_at").alias("hour"))
        .agg(F.count(F.lit(1)).alias("orders"), mean_minutes("micros", 2).alias("mean_minutes"))
    )
    carried = (
        kept.groupBy("courier_id", "order_id")
        .agg(
            F.min(F.when(F.col("action") == ACCEPT_ORDER, F.col("time"))).alias("start"),
            F.max(F.when(F.col("action") == DELIVER_ORDER, F.col("time"))).alias("end"),
        )
        .filter(F.col("end") > F.col("start"))
    )
    in_hand = (
        carried_by_hour(carried)
        .groupBy(F.hour("hour").alias("hour"))
        .agg(ratio(F.sum("held"), F.sum("busy")).alias("orders_in_hand"))
    )
    return (
        delivered.join(in_hand, "hour", "full")
        .select("hour", F.coalesce("orders", F.lit(0)).alias("orders"), "mean_minutes", "orders_in_hand")
        .orderBy("hour")
    )


def courier_state_at_order(delivery_orders: DataFrame, courier_actions: DataFrame, on_duty_hours: int = 2) -> DataFrame:
    """Per order: couriers busy and free when it was placed, and minutes until one accepted it.

    A courier is on duty for ``on_duty_hours`` after each acceptance or
    delivery, that moment included, and busy while one of these acceptances
    is of an order that they haven't delivered yet.  Both are unions of time
    intervals, so the number of couriers only changes where a union begins
    or ends.  These changes and the orders are put in one series, in which
    each order meets the sum of all changes up to its time: nothing is ever
    joined on a range.  Intervals end with the clock hour and are taken up
    in the next, and within an hour each minute starts from the sum of the
    minutes before it, so no task orders more than one minute's events.
    """
    events = courier_actions.filter(F.col("action").isin(ACCEPT_ORDER, DELIVER_ORDER) & F.col("time").isNotNull())
    stay = F.expr(f"INTERVAL '{on_duty_hours}' HOUR + INTERVAL '0.000001' SECOND")
    until = F.col("time") + stay
    # Events closer than a stay leave no gap, so those of one part of the day make one interval.
    part = F.floor(F.hour("time") / F.lit(on_duty_hours)) if on_duty_hours else F.col("time")
    duty = events.groupBy("courier_id", day("time"), part).agg(F.min("time").alias("start"), (F.max("time") + stay).alias("end")).select("courier_id", "start", "end")
    done = events.filter(F.col("action") == DELIVER_ORDER).groupBy("courier_id", "order_id").agg(F.min("time").alias("done"))
    accepted = events.filter(F.col("action") == ACCEPT_ORDER)
    carrying = (
        accepted.join(done, ["courier_id", "order_id"], "left")
        .select("courier_id", F.col("time").alias("start"), F.least(until, "done").alias("end"))
        .filter(F.col("end") > F.col("start"))
    )

    def changes(intervals: DataFrame, name: str) -> DataFrame:
        parts = carried_by_hour(intervals).filter(F.col("busy") > 0)
        ends = F.array(F.struct(F.col("uncovered_from").alias("at"), F.lit(1).alias(name)), F.struct(F.col("hi").alias("at"), F.lit(-1).alias(name)))
        return parts.select("hour", F.inline(ends))

    placed = delivery_orders.select(hour_start("creation_time").alias("hour"), F.col("creation_time").alias("at"), "order_id")
    series = (
        changes(duty, "duty").unionByName(changes(carrying, "carrying"), allowMissingColumns=True).unionByName(placed, allowMissingColumns=True)
        .withColumn("minute", F.floor(micros_between("hour", "at") / F.lit(60_000_000)))
    )
    # Read twice, for the minutes' sums and for the orders.
    saved = scratch_dir(delivery_orders.sparkSession, "courier-changes")
    series.write.parquet(saved)
    series = delivery_orders.sparkSession.read.parquet(saved)
    earlier = Window.partitionBy("hour").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = series.groupBy("hour", "minute").agg(F.sum("duty").alias("d"), F.sum("carrying").alias("c"))
    minutes = minutes.select("hour", "minute", F.sum("d").over(earlier).alias("duty_before"), F.sum("c").over(earlier).alias("carrying_before"))
    # All changes at the very time of an order count, so the frame takes in rows of equal time.
    so_far = Window.partitionBy("hour", "minute").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    at_order = (
        series.withColumn("duty", F.sum("duty").over(so_far)).withColumn("carrying", F.sum("carrying").over(so_far))
        .filter("order_id is not null").join(minutes, ["hour", "minute"])
    )
    total = lambda name: F.coalesce(name, F.lit(0)) + F.coalesce(f"{name}_before", F.lit(0))
    waited = accepted.groupBy("order_id").agg(F.min("time").alias("accepted_at"))
    return at_order.join(waited, "order_id", "left").select(
        "order_id", total("carrying").alias("busy_couriers"), (total("duty") - total("carrying")).alias("free_couriers"),
        minutes_between("at", "accepted_at").alias("wait_minutes"),
    )


def courier_shift_utilisation(courier_actions: DataFrame) -> DataFrame:
    """Per courier and date: the shift span and the share of it spent carrying an order.

    An order is carried by a courier from that courier's first
    ``accept_order`` to their first ``deliver_order`` of it (orders with
    a missing or earlier delivery carry nothing).  Overlapping orders
    count once: ``busy_minutes`` is the length of the union of the
    carrying intervals within the date, so a delivery that runs past
    midnight counts on both dates.  The shift runs from the courier's
    first event of the date (or midnight, when an order is still being
    carried) to the last event (or midnight, when one is carried into
    the next date).  ``utilisation`` is busy time as percent of the
    shift, NULL for a shift of zero length; ``delivered_orders`` counts
    carried orders delivered on the date.
    """
    carried = (
        courier_actions.groupBy("courier_id", "order_id")
        .agg(
            F.min(F.when(F.col("action") == ACCEPT_ORDER, F.col("time"))).alias("start"),
            F.min(F.when(F.col("action") == DELIVER_ORDER, F.col("time"))).alias("end"),
        )
        .filter(F.col("end") > F.col("start"))
    )
    busy = (
        carried_by_hour(carried)
        .groupBy("courier_id", day("hour").alias("date"))
        .agg(
            F.sum("busy").alias("_busy"),
            F.min("lo").alias("_lo"),
            F.max("hi").alias("_hi"),
        )
    )
    events = courier_actions.groupBy("courier_id", day("time").alias("date")).agg(
        F.min("time").alias("_first"), F.max("time").alias("_last")
    )
    delivered = carried.groupBy("courier_id", day("end").alias("date")).agg(
        F.count(F.lit(1)).alias("_delivered")
    )
    shifts = (
        events.join(busy, ["courier_id", "date"], "full")
        .join(delivered, ["courier_id", "date"], "left")
        .select(
            "courier_id",
            "date",
            F.least("_first", "_lo").alias("shift_start"),
            F.greatest("_last", "_hi").alias("shift_end"),
            F.coalesce("_busy", F.lit(0)).alias("_busy"),
            F.coalesce("_delivered", F.lit(0)).cast("bigint").alias("delivered_orders"),
        )
    )
    span = micros_between("shift_start", "shift_end")
    return shifts.select(
        "courier_id",
        "date",
        "shift_start",
        "shift_end",
        F.round(minutes_between("shift_start", "shift_end"), 2).alias("shift_minutes"),
        F.round((F.col("_busy") / F.lit(60_000_000.0)).cast("double"), 2).alias("busy_minutes"),
        percent("_busy", F.when(span > 0, span)).alias("utilisation"),
        "delivered_orders",
    ).orderBy("courier_id", "date")


def hourly_order_value(delivery_orders: DataFrame, products: DataFrame, user_actions: DataFrame) -> DataFrame:
    """Orders, revenue and average check by hour of creation.

    Counts orders of ``delivery_orders`` that have a ``create_order`` row
    and are never cancelled, by the hour of their ``creation_time``.
    ``revenue`` sums known prices over their basket elements (NULL when
    nothing is priced), ``average_check`` divides it by the orders with
    at least one priced element, and ``revenue_share`` is the hour's
    percent of all hours' revenue.  Couriers are staffed by hour; this
    shows where the value, not just the count, of orders falls.  The log
    is reduced to one status row per order before the join, and baskets
    are priced per (hour, order, product) before summing.
    """
    kept = order_flags(user_actions).filter(F.col("created") & ~F.col("cancelled")).select("order_id")
    orders = delivery_orders.select(
        "order_id", "product_ids", F.hour("creation_time").cast("int").alias("hour")
    ).join(kept, "order_id", "left_semi")
    counts = orders.select("hour", "order_id").distinct().groupBy("hour").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders")
    )
    values = (
        priced(unit_counts(orders, ("hour", "order_id")), products, "inner")
        .groupBy("hour", "order_id")
        .agg(F.sum("value").alias("_value"), F.count("price").alias("_priced"))
        .groupBy("hour")
        .agg(
            money_sum("_value").alias("revenue"),
            F.count_if(F.col("_priced") > 0).cast("bigint").alias("valued_orders"),
        )
    )
    rows = counts.join(values, "hour", "left")
    return (
        with_grand_total(rows, "revenue", "_total")
        .select(
            "hour",
            "orders",
            F.coalesce("valued_orders", F.lit(0)).cast("bigint").alias("valued_orders"),
            "revenue",
            ratio("revenue", F.when(F.col("valued_orders") > 0, F.col("valued_orders"))).alias("average_check"),
            percent("revenue", "_total").alias("revenue_share"),
        )
        .orderBy(F.col("hour").asc_nulls_first())
    )


def courier_idle_gaps(courier_actions: DataFrame) -> DataFrame:
    """Per courier and date: the waits between a delivery and the courier's next acceptance.

    For every distinct ``deliver_order`` time of a courier, the gap runs
    to the courier's first ``accept_order`` at or after it on the same
    calendar date; a delivery with no later acceptance that date ends
    the shift and has no gap.  Events without a time are ignored.  Rows: courier-dates with a delivery, with
    the number of gaps, their total and the longest, in minutes
    (``idle_minutes`` 0 and ``longest_gap_minutes`` NULL without gaps).
    Long gaps show dispatch slack: couriers free while orders wait.

    A window over all events of a courier and date would put a fleet
    account holding a large share of the rows into one task.  Instead
    the next acceptance is found in two steps: inside the delivery's
    clock hour by a window over that hour's events, else as the first
    acceptance of a later hour of the date, by a window over at most 24
    hourly rows.
    """
    events = (
        courier_actions.filter(F.col("action").isin(ACCEPT_ORDER, DELIVER_ORDER) & F.col("time").isNotNull())
        .select(
            "courier_id",
            "time",
            (F.col("action") == ACCEPT_ORDER).alias("accept"),
        )
        .distinct()
        .withColumn("date", day("time"))
        .withColumn("hour", hour_start("time"))
    )
    keys = ["courier_id", "date"]
    later_in_hour = (
        Window.partitionBy(*keys, "hour")
        .orderBy("time", "accept")
        .rowsBetween(1, Window.unboundedFollowing)
    )
    within = events.withColumn(
        "_next_here", F.min(F.when(F.col("accept"), F.col("time"))).over(later_in_hour)
    )
    hours = events.groupBy(*keys, "hour").agg(F.min(F.when(F.col("accept"), F.col("time"))).alias("_first"))
    later_hours = Window.partitionBy(*keys).orderBy("hour").rowsBetween(1, Window.unboundedFollowing)
    hours = hours.select(*keys, "hour", F.min("_first").over(later_hours).alias("_next_later"))
    gaps = (
        within.filter(~F.col("accept"))
        .join(hours, [*keys, "hour"])
        .select(*keys, micros_between("time", F.coalesce("_next_here", "_next_later")).alias("_gap"))
    )
    return (
        gaps.groupBy(*keys)
        .agg(
            F.count("_gap").cast("bigint").alias("gaps"),
            F.sum("_gap").alias("_idle"),
            F.max("_gap").alias("_longest"),
        )
        .select(
            *keys,
            "gaps",
            F.round((F.coalesce("_idle", F.lit(0)) / F.lit(60_000_000.0)).cast("double"), 2).alias("idle_minutes"),
            F.round((F.col("_longest") / F.lit(60_000_000.0)).cast("double"), 2).alias("longest_gap_minutes"),
        )
        .orderBy(*keys)
    )


def courier_retention(courier_actions: DataFrame, horizons: Sequence[int] = (7, 14, 30)) -> DataFrame:
    """Share of couriers still delivering ``h`` days after their first delivery, per starting week.

    Couriers are grouped by the Monday of the week of their first
    ``deliver_order``.  For each horizon ``h`` a courier is *observed*
    when the log (its latest event date) reaches ``h`` days past the
    first delivery, and *retained* when they delivered on that day or
    later.  ``retention`` is retained as percent of observed, NULL while
    no courier of the week can be observed that long, so young cohorts
    are not mistaken for lost ones.  Couriers are reduced to one row
    each before anything is grouped, and the log's end date is a
    one-row aggregate broadcast to every courier.
    """
    spans = F.array(*[F.lit(int(h)) for h in horizons])
    couriers = (
        courier_actions.filter((F.col("action") == DELIVER_ORDER) & F.col("time").isNotNull())
        .groupBy("courier_id")
        .agg(F.min(day("time")).alias("first"), F.max(day("time")).alias("last"))
    )
    log_end = courier_actions.agg(F.max(day("time")).alias("_end")).withColumn("_one", F.lit(1))
    rows = (
        couriers.withColumn("_one", F.lit(1))
        .join(F.broadcast(log_end), "_one")
        .select(
            F.trunc("first", "week").alias("start_week"),
            "first",
            "last",
            "_end",
            F.explode(spans).alias("horizon_days"),
        )
        .withColumn("_due", F.date_add("first", F.col("horizon_days")))
    )
    return (
        rows.groupBy("start_week", "horizon_days")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("couriers"),
            F.count_if(F.col("_due") <= F.col("_end")).cast("bigint").alias("observed"),
            F.count_if(F.col("last") >= F.col("_due")).cast("bigint").alias("retained"),
        )
        .select(
            "start_week",
            F.col("horizon_days").cast("int").alias("horizon_days"),
            "couriers",
            "observed",
            "retained",
            percent("retained", F.when(F.col("observed") > 0, F.col("observed"))).alias("retention"),
        )
        .orderBy("start_week", "horizon_days")
    )
