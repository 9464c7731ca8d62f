"""Order status, baskets and order values.

An order is *cancelled* when the customer log holds a ``cancel_order``
row for it at any time, even long after the reported dates.  A *valid
creation* is a ``create_order`` row of an order that is not cancelled.

Scale notes: every status lookup is keyed by ``order_id``.  The log is
first reduced to one row per order (partial aggregation runs map-side,
so repeated events never cross the network), and the join is left to
Spark: a small status side is broadcast after Spark's own size check,
a large one is sort-merge joined on ``order_id``.  Baskets are exploded
and pre-aggregated to (key, product) unit counts before the catalogue
join, so the priced join works on at most keys x products rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deliverlens.functions.dates import day
from deliverlens.sources.schemas import CANCEL_ORDER, CREATE_ORDER, DELIVER_ORDER


def cancelled_order_ids(user_actions: DataFrame) -> DataFrame:
    """Distinct ``order_id`` with a ``cancel_order`` row."""
    return user_actions.filter(F.col("action") == CANCEL_ORDER).select("order_id").distinct()


def created_order_ids(user_actions: DataFrame) -> DataFrame:
    """Distinct ``order_id`` with a ``create_order`` row."""
    return user_actions.filter(F.col("action") == CREATE_ORDER).select("order_id").distinct()


def delivered_order_ids(courier_actions: DataFrame) -> DataFrame:
    """Distinct ``order_id`` with a ``deliver_order`` row."""
    return courier_actions.filter(F.col("action") == DELIVER_ORDER).select("order_id").distinct()


def exclude_cancelled(df: DataFrame, user_actions: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``order_id`` was never cancelled (anti join)."""
    return df.join(cancelled_order_ids(user_actions), "order_id", "left_anti")


def with_cancelled_flag(df: DataFrame, user_actions: DataFrame, name: str = "cancelled") -> DataFrame:
    """Add boolean ``name``: the row's order has a cancellation, never NULL."""
    marks = cancelled_order_ids(user_actions).withColumn(name, F.lit(True))
    return df.join(marks, "order_id", "left").withColumn(name, F.coalesce(F.col(name), F.lit(False)))


def flag_user_actions(user_actions: DataFrame) -> DataFrame:
    """The customer log with ``date``, ``cancelled`` and ``valid`` columns.

    ``valid`` marks valid creations: ``create_order`` rows of orders
    that are never cancelled.
    """
    flagged = with_cancelled_flag(user_actions, user_actions)
    return flagged.withColumn("date", day("time")).withColumn(
        "valid", (F.col("action") == CREATE_ORDER) & ~F.col("cancelled")
    )


def valid_creations(user_actions: DataFrame) -> DataFrame:
    """``create_order`` rows of orders that are never cancelled, with ``date``."""
    creates = user_actions.filter(F.col("action") == CREATE_ORDER)
    return exclude_cancelled(creates, user_actions).withColumn("date", day("time"))


def order_flags(user_actions: DataFrame) -> DataFrame:
    """One row per order in the customer log: ``created`` and ``cancelled`` flags."""
    return user_actions.groupBy("order_id").agg(
        F.bool_or(F.col("action") == CREATE_ORDER).alias("created"),
        F.bool_or(F.col("action") == CANCEL_ORDER).alias("cancelled"),
    )


def order_status(
    delivery_orders: DataFrame, user_actions: DataFrame, courier_actions: DataFrame
) -> DataFrame:
    """Per order of ``delivery_orders``: created, cancelled and delivered flags.

    Flags ignore times and repeats and are never NULL; orders that occur
    only in the logs are not rows.
    """
    delivered = delivered_order_ids(courier_actions).withColumn("delivered", F.lit(True))
    return (
        delivery_orders.select("order_id")
        .join(order_flags(user_actions), "order_id", "left")
        .join(delivered, "order_id", "left")
        .select(
            "order_id",
            F.coalesce("created", F.lit(False)).alias("created"),
            F.coalesce("cancelled", F.lit(False)).alias("cancelled"),
            F.coalesce("delivered", F.lit(False)).alias("delivered"),
        )
    )


def valid_orders(delivery_orders: DataFrame, user_actions: DataFrame) -> DataFrame:
    """Orders never cancelled, with or without a ``create_order`` row, as stored."""
    return exclude_cancelled(delivery_orders, user_actions).select(
        "order_id", "creation_time", "product_ids"
    )


def basket_elements(orders: DataFrame, keep: tuple[str, ...] = ("order_id", "creation_time")) -> DataFrame:
    """One row per basket element: ``keep`` columns, 1-based ``position``, ``product_id``.

    NULL and empty baskets give no rows; repeated ids are kept.
    """
    return orders.select(
        *keep, F.posexplode("product_ids").alias("pos", "product_id")
    ).select(*keep, (F.col("pos") + 1).cast("int").alias("position"), "product_id")


def order_items(delivery_orders: DataFrame, products: DataFrame, how: str = "left") -> DataFrame:
    """One priced row per unit of every basket.

    ``how="left"`` keeps unknown ids with NULL name and price,
    ``how="inner"`` drops them.
    """
    items = basket_elements(delivery_orders)
    return items.join(products.select("product_id", "name", "price"), "product_id", how).select(
        "order_id",
        "position",
        "product_id",
        "creation_time",
        "name",
        F.col("price").cast("decimal(38,2)").alias("price"),
    )


def unit_counts(orders: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Units per ``keys`` and ``product_id`` over all basket elements.

    The explode and the count run in one map stage with partial
    aggregation, so only (keys, product) counts are shuffled.
    """
    elements = orders.select(*keys, F.explode("product_ids").alias("product_id"))
    return elements.groupBy(*keys, "product_id").agg(F.count(F.lit(1)).alias("units"))


def priced(units: DataFrame, products: DataFrame, how: str = "left") -> DataFrame:
    """Join unit counts to the catalogue; ``value = units * price``.

    ``known`` is true for ids present in the catalogue and NULL otherwise,
    so a listed product without a price is still known.
    """
    catalogue = products.select("product_id", "name", "price", F.lit(True).alias("known"))
    return units.join(catalogue, "product_id", how).withColumn(
        "value", (F.col("units") * F.col("price")).cast("decimal(38,2)")
    )


def order_totals(delivery_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Value and priced units of each order with at least one known element.

    Cancellation is not considered; orders with NULL or empty baskets or
    only unknown ids are absent.  Elements are priced before they are
    summed, so one row per order is shuffled.
    """
    elements = delivery_orders.select("order_id", F.explode("product_ids").alias("product_id"))
    return (
        elements.join(products.select("product_id", "price"), "product_id")
        .groupBy("order_id")
        .agg(
            F.sum("price").cast("decimal(38,2)").alias("order_value"),
            F.count(F.lit(1)).cast("bigint").alias("units"),
        )
    )


def valid_order_values(
    delivery_orders: DataFrame, products: DataFrame, user_actions: DataFrame
) -> DataFrame:
    """``order_totals`` of never-cancelled orders, with the creation date."""
    totals = order_totals(delivery_orders, products)
    dated = delivery_orders.select("order_id", day("creation_time").alias("order_date"))
    return exclude_cancelled(totals.join(dated, "order_id"), user_actions)
