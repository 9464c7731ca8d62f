"""VAT and operating-cost building blocks.

The VAT list is resolved against the catalogue, so the fact tables only
ever join a per-product rate; cost rates are resolved to one row per
date before they meet the daily aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deliverlens.functions.dates import day
from deliverlens.functions.numeric import ratio
from deliverlens.operators.orders import basket_elements, valid_orders
from deliverlens.sources.schemas import DELIVER_ORDER


def product_vat(products: DataFrame, vat_reduced: DataFrame) -> DataFrame:
    """Per product: ``rate`` (0.10 reduced, 0.20 standard) and the ``vat`` in its price.

    The reduced rate needs the lower-cased name to equal a listed name
    exactly (no trimming, no Unicode normalisation).  The VAT contained
    in a VAT-inclusive price is ``price * r / (1 + r)``, computed as
    ``price * 10 / 110`` or ``price * 20 / 120`` so the factor is exact,
    and rounded half away from zero to cents.
    """
    reduced = vat_reduced.select(F.col("name").alias("_vat_name")).distinct().withColumn("_reduced", F.lit(True))
    joined = products.select("product_id", "name", "price").join(
        reduced, F.lower(F.col("name")) == F.col("_vat_name"), "left"
    )
    is_reduced = F.coalesce(F.col("_reduced"), F.lit(False))
    return joined.select(
        "product_id",
        "name",
        "price",
        F.when(is_reduced, F.lit(0.10)).otherwise(F.lit(0.20)).cast("decimal(4,2)").alias("rate"),
        F.when(is_reduced, ratio(F.col("price") * 10, F.lit(110)))
        .otherwise(ratio(F.col("price") * 20, F.lit(120)))
        .alias("vat"),
    )


def item_vat(delivery_orders: DataFrame, products: DataFrame, vat_reduced: DataFrame) -> DataFrame:
    """VAT included in each sold unit: one row per known basket element."""
    items = basket_elements(delivery_orders, ("order_id",))
    return items.join(product_vat(products, vat_reduced), "product_id").select(
        "order_id", "position", "product_id", "rate", "vat"
    )


def rates_by_date(dates: DataFrame, cost_rates: DataFrame) -> DataFrame:
    """The cost-rate row in force on each distinct ``date`` of ``dates``.

    An as-of lookup without a range join: the distinct dates and the
    rate changes are stacked into one series ordered by date (a rate
    change sorts before a date equal to its ``valid_from``), and each
    date carries forward the latest rate row seen before it.  The series
    has one row per day plus one per rate change, so its single ordered
    window stays small however large the fact tables are.
    """
    rate_cols = [c for c in cost_rates.columns if c != "valid_from"]
    rates_type = cost_rates.select(F.struct(*rate_cols)).schema[0].dataType
    days = dates.select("date").distinct().select(
        "date", F.lit(1).alias("_is_date"), F.lit(None).cast(rates_type).alias("_rates")
    )
    changes = cost_rates.filter(F.col("valid_from").isNotNull()).select(
        F.col("valid_from").alias("date"), F.lit(0).alias("_is_date"), F.struct(*rate_cols).alias("_rates")
    )
    upto = Window.orderBy("date", "_is_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = days.unionByName(changes).select(
        "date", "_is_date", F.last("_rates", ignorenulls=True).over(upto).alias("_rates")
    )
    return carried.filter(F.col("_is_date") == 1).select("date", *[F.col(f"_rates.{c}").alias(c) for c in rate_cols])


def with_rates(daily: DataFrame, cost_rates: DataFrame) -> DataFrame:
    """Attach the cost-rate row in force on each ``date`` (latest ``valid_from`` not after it)."""
    return daily.join(rates_by_date(daily, cost_rates), "date", "left")


def carry_rates(daily: DataFrame, cost_rates: DataFrame) -> DataFrame:
    """``with_rates`` for one row per date, which is computed only once.

    The rows themselves are put in one series with the rate changes, so
    nothing is joined back to them.
    """
    rate_cols = [c for c in cost_rates.columns if c != "valid_from"]
    changes = cost_rates.filter(F.col("valid_from").isNotNull()).select(F.col("valid_from").alias("date"), F.struct(*rate_cols).alias("_rates"))
    series = daily.select("date", F.struct("*").alias("_row")).unionByName(changes, allowMissingColumns=True)
    upto = Window.orderBy("date", F.col("_row").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = series.withColumn("_rates", F.last("_rates", ignorenulls=True).over(upto)).filter(F.col("_row").isNotNull())
    return carried.select("_row.*", "_rates.*")


def courier_day_deliveries(courier_actions: DataFrame) -> DataFrame:
    """``deliver_order`` rows per (courier_id, date), repeats and cancelled orders counted."""
    return (
        courier_actions.filter(F.col("action") == DELIVER_ORDER)
        .groupBy("courier_id", day("time").alias("date"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("deliveries"))
    )


def operating_costs(
    delivery_orders: DataFrame,
    user_actions: DataFrame,
    courier_actions: DataFrame,
    cost_rates: DataFrame,
    bonus_min: int = 5,
) -> DataFrame:
    """Daily fixed, assembly, delivery and courier-bonus costs.

    One row per date with a never-cancelled order created or a delivery.
    Assembly counts never-cancelled orders by creation date (empty
    baskets included); delivery counts ``deliver_order`` rows; a bonus is
    paid per courier with at least ``bonus_min`` deliveries that date.
    The courier-day aggregate feeds both courier terms.
    """
    assembled = (
        valid_orders(delivery_orders, user_actions)
        .groupBy(day("creation_time").alias("date"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("assembled"))
    )
    courier_days = courier_day_deliveries(courier_actions)
    delivered = courier_days.groupBy("date").agg(
        F.sum("deliveries").cast("bigint").alias("delivered"),
        F.count_if(F.col("deliveries") >= bonus_min).cast("bigint").alias("bonus_couriers"),
    )
    daily = assembled.join(delivered, "date", "full").select(
        "date",
        F.coalesce("assembled", F.lit(0)).cast("bigint").alias("assembled"),
        F.coalesce("delivered", F.lit(0)).cast("bigint").alias("delivered"),
        F.coalesce("bonus_couriers", F.lit(0)).cast("bigint").alias("bonus_couriers"),
    )
    rated = carry_rates(daily, cost_rates)
    out = rated.select(
        "date",
        "assembled",
        "delivered",
        "bonus_couriers",
        F.col("fixed_cost").cast("decimal(38,2)").alias("fixed"),
        (F.col("assembly_cost") * F.col("assembled")).cast("decimal(38,2)").alias("assembly"),
        (F.col("delivery_cost") * F.col("delivered")).cast("decimal(38,2)").alias("delivery"),
        (F.col("bonus_cost") * F.col("bonus_couriers")).cast("decimal(38,2)").alias("bonus"),
    )
    return out.withColumn(
        "costs", (F.col("fixed") + F.col("assembly") + F.col("delivery") + F.col("bonus")).cast("decimal(38,2)")
    )
