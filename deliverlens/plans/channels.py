"""How and where orders are placed: revenue by channel, load by zone, and accounts behind shared cards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deliverlens.functions.dates import day
from deliverlens.functions.numeric import money_sum, ratio
from deliverlens.operators.components import components
from deliverlens.operators.durations import order_delivery_duration
from deliverlens.operators.orders import exclude_cancelled, order_totals, valid_orders
from deliverlens.plans.operations import mean_minutes
from deliverlens.sources.schemas import CREATE_ORDER, DELIVER_ORDER

CHANNEL = ("date", "region", "platform", "payment_method")


def cleaned(name: str) -> Column:
    """A channel's name in lower case without spaces at its ends, ``unknown`` if there is none."""
    return F.coalesce(F.nullif(F.lower(F.trim(name)), F.lit("")), F.lit("unknown")).alias(name)


def subtotals(rows: DataFrame) -> DataFrame:
    """Every row once for each subtotal it belongs to: ``level`` tells which columns of a channel are summed over, and these are NULL.

    Unlike ``cube`` it leaves the rows in their partitions.
    """
    levels = [
        F.struct(F.lit(level).alias("level"), *[(F.lit(None) if level >> i & 1 else F.col(c)).cast(rows.schema[c].dataType).alias(c) for i, c in enumerate(CHANNEL)])
        for level in range(1 << len(CHANNEL))
    ]
    others = [c for c in rows.columns if c not in CHANNEL]
    return rows.select(*others, F.explode(F.array(*levels)).alias("subtotal")).select("subtotal.*", *others)


def revenue_by_channel(delivery_orders: DataFrame, products: DataFrame, user_actions: DataFrame, order_details: DataFrame) -> DataFrame:
    """Orders, buyers and revenue by date, region, platform and payment method, with every subtotal.

    A column is NULL in the rows that sum over it.  Cancelled orders don't
    count.  Orders are summed to one row per channel before the subtotals
    multiply the rows.  Buyers are dealt to tasks by user, so that each task
    counts its own users in every subtotal and only the counts are shuffled.
    """
    orders = (
        valid_orders(delivery_orders, user_actions).select("order_id", day("creation_time").alias("date"))
        .join(order_details, "order_id", "left").select("order_id", "date", *map(cleaned, CHANNEL[1:]))
    )
    values = order_totals(delivery_orders, products).select("order_id", "order_value")
    sums = orders.join(values, "order_id", "left").groupBy(*CHANNEL).agg(F.count(F.lit(1)).alias("orders"), money_sum("order_value").alias("revenue"))
    created = user_actions.filter(F.col("action") == CREATE_ORDER).select("order_id", "user_id")
    buyers = subtotals(orders.join(created, "order_id").select(*CHANNEL, "user_id").repartition("user_id")).distinct()
    counted = buyers.filter("user_id is not null").select("level", *CHANNEL, F.lit(1).alias("buyers"))
    return subtotals(sums).unionByName(counted, allowMissingColumns=True).groupBy("level", *CHANNEL).agg(
        F.sum("orders").alias("orders"), F.coalesce(F.sum("buyers"), F.lit(0)).alias("buyers"),
        F.coalesce(money_sum("revenue"), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
    ).drop("level")


def zone_delivery_load(courier_actions: DataFrame, user_actions: DataFrame, order_details: DataFrame) -> DataFrame:
    """Per delivery zone and date: orders per courier, delivery minutes, and how far these exceed the usual.

    ``extra_minutes`` compares each order with the mean of all orders accepted
    in the same hour of day, so a zone isn't blamed for busy evenings.
    """
    kept = exclude_cancelled(courier_actions, user_actions)
    zones = order_details.select("order_id", "zone")
    orders = order_delivery_duration(kept).filter("micros is not null").join(zones, "order_id", "left").select(
        "order_id", "zone", F.col("accept_date").alias("date"), F.hour("accepted_at").alias("hour"), "micros"
    )
    carriers = kept.filter(F.col("action") == DELIVER_ORDER).select("order_id", "courier_id").distinct()
    couriers = orders.join(carriers, "order_id").groupBy("zone", "date").agg(F.count_distinct("courier_id").alias("couriers"))
    # Microseconds with 12 more places: only the last step rounds to what is reported.
    hours = orders.groupBy("hour").agg((F.sum("micros").cast("decimal(22,0)") / F.count("micros").cast("decimal(12,0)")).cast("decimal(26,12)").alias("usual"))
    loads = orders.join(hours, "hour").groupBy("zone", "date").agg(
        F.count(F.lit(1)).alias("orders"), mean_minutes("micros", 2).alias("mean_minutes"), F.sum(F.col("micros") - F.col("usual")).cast("decimal(34,12)").alias("extra")
    )
    minutes = (F.col("extra") / (F.col("orders") * 60_000_000).cast("decimal(20,0)")).cast("decimal(38,14)")
    joined = loads.join(couriers.withColumnRenamed("zone", "_zone").withColumnRenamed("date", "_date"), F.col("zone").eqNullSafe(F.col("_zone")) & (F.col("date") == F.col("_date")))
    return joined.select(
        "zone", "date", "orders", "couriers", ratio("orders", "couriers").alias("orders_per_courier"), "mean_minutes",
        F.round(F.round(minutes, 11), 2).cast("decimal(38,2)").alias("extra_minutes"),
    )


def linked_accounts(user_actions: DataFrame, order_details: DataFrame) -> DataFrame:
    """Accounts that share saved cards, directly or through others, as households.

    Every user of a card is linked to its smallest user id, so a card with
    very many users makes no more links than it has users.  One account of a
    household ``counts_as_new``: the one seen first, of several the smallest.
    """
    paid = order_details.filter("card_id is not null").select("order_id", "card_id")
    used = user_actions.filter(F.col("action") == CREATE_ORDER).select("order_id", "user_id").join(paid, "order_id").select("user_id", "card_id").distinct()
    first = used.groupBy("card_id").agg(F.min("user_id").alias("b"))
    linked = components(used.join(first, "card_id").select(F.col("user_id").alias("a"), "b"))
    seen = user_actions.groupBy("user_id").agg(F.min("time").alias("since"))
    cards = used.groupBy("user_id").agg(F.count(F.lit(1)).alias("cards"))
    users = seen.join(linked, F.col("user_id") == F.col("id"), "left").join(cards, "user_id", "left").select(
        "user_id", F.coalesce("component", "user_id").alias("household_id"), F.coalesce("cards", F.lit(0)).alias("cards"), "since"
    )
    households = users.groupBy("household_id").agg(F.count(F.lit(1)).alias("accounts"), F.min(F.struct("since", "user_id")).alias("first"))
    return users.join(households, "household_id").select("user_id", "household_id", "accounts", "cards", (F.col("user_id") == F.col("first.user_id")).alias("counts_as_new"))
