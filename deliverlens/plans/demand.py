"""Demand forecast: units of every product for each of the next days.

The shop's daily total follows a line with a weekday effect, and each
product has a share of it.  Most products sell a few units a day, too few
to learn a weekday pattern from one product alone, so a product's share on
a weekday is drawn towards its share on all days.  Older days count less.
How fast they fade, for the total and for the shares, and how strongly
shares are drawn is learned: every setting forecasts the last days before
the cut-off from those before them, and the one with the least squared
error is used.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deliverlens.functions.dates import day, iso_weekday
from deliverlens.operators.orders import exclude_cancelled, unit_counts
from deliverlens.sources.sinks import checkpointed

#: Days after which a day counts half, and mean days that a product's overall share counts for.
HALF_LIVES, PULLS = (4.0, 8.0, 16.0, 64.0), (1.0, 4.0, 16.0)
#: Days of zero that each weekday's effect on the total is drawn towards.
WEEKDAY_PULL = 3.0


def daily_units(delivery_orders: DataFrame, user_actions: DataFrame, cutoff: dt.date) -> DataFrame:
    """Units per ``product_id`` and ``date`` of orders created, and not cancelled, before ``cutoff``."""
    before = lambda time: F.col(time) < F.lit(cutoff).cast("timestamp_ntz")
    orders = exclude_cancelled(delivery_orders.filter(before("creation_time")), user_actions.filter(before("time")))
    dated = orders.select(day("creation_time").alias("date"), "product_ids")
    return unit_counts(dated, ("date",)).filter("product_id is not null")


def total_forecast(totals: dict[dt.date, int], start: dt.date, days: int, half_life: float) -> list[float]:
    """Expected units of the whole shop on ``days`` days from ``start``, from one number for each earlier day."""
    known = sorted(d for d in totals if d < start)
    if not known:
        return [0.0] * days
    units = np.array([totals[d] for d in known], float)

    def terms(dates: list[dt.date]) -> np.ndarray:
        return np.array([[1.0, (d - start).days / (start - known[0]).days, *(float(d.weekday() == k) for k in range(7))] for d in dates])

    weights = np.array([0.5 ** ((start - d).days / half_life) for d in known])
    x = terms(known)
    # The slope is drawn towards none just enough to settle a series of one day.
    pull = np.diag([0.0, 1e-6] + [WEEKDAY_PULL] * 7)
    line = np.linalg.solve(x.T @ (weights[:, None] * x) + pull, x.T @ (weights * units))
    return np.maximum(terms([start + dt.timedelta(i) for i in range(days)]) @ line, 0.0).tolist()


def faded(rows: DataFrame, start: dt.date) -> DataFrame:
    """Rows dated before ``start``, once for each half-life, with their ``weekday`` and faded units as ``sold``."""
    weight = F.pow(F.lit(0.5), F.datediff(F.lit(start), "date") / F.col("half_life"))
    each = rows.filter(F.col("date") < F.lit(start)).select("*", F.explode(F.array(*map(F.lit, HALF_LIVES))).alias("half_life"))
    return each.select("*", iso_weekday("date").alias("weekday"), weight.alias("weight"), (F.col("units") * weight).alias("sold"))


def product_forecasts(daily: DataFrame, start: dt.date, totals: list[float]) -> DataFrame:
    """Expected units from ``start`` on by every setting, given the shop's: ``product_id``, ``date``, ``half_life``, ``pull``, ``expected``."""
    shop = faded(daily.groupBy("date").agg(F.sum("units").alias("units")), start)
    weekdays = shop.groupBy("half_life", "weekday").agg(F.sum("sold").alias("all_sold"))
    overall = shop.groupBy("half_life").agg(F.sum("sold").alias("ever_sold"), (F.sum("sold") / F.sum("weight")).alias("mean_day"))
    sold = faded(daily, start).groupBy("product_id", "half_life", "weekday").agg(F.sum("sold").alias("sold"))
    products = sold.groupBy("product_id", "half_life").agg(F.sum("sold").alias("product_sold")).join(overall, "half_life")
    ahead = F.array(*[F.struct(F.lit(start + dt.timedelta(i)).alias("date"), F.lit(total).alias("total")) for i, total in enumerate(totals)])
    rows = (
        products.select("*", F.inline(ahead)).withColumn("weekday", iso_weekday("date"))
        .join(weekdays, ["half_life", "weekday"], "left").join(sold, ["product_id", "half_life", "weekday"], "left")
        .select("*", F.explode(F.array(*map(F.lit, PULLS))).alias("pull"))
    )
    drawn = F.col("pull") * F.col("mean_day")
    share = (F.coalesce("sold", F.lit(0.0)) + drawn * F.col("product_sold") / F.col("ever_sold")) / (F.coalesce("all_sold", F.lit(0.0)) + drawn)
    return rows.select("product_id", "date", "half_life", "pull", (share * F.col("total")).alias("expected"))


def best_total(totals: dict[dt.date, int], cutoff: dt.date, days: int) -> float:
    """The half-life that best forecasts the shop's last ``days`` before ``cutoff``."""
    start = cutoff - dt.timedelta(days)
    actual = [totals.get(start + dt.timedelta(i), 0) for i in range(days)]
    error = lambda half_life: sum((a - b) ** 2 for a, b in zip(actual, total_forecast(totals, start, days, half_life)))
    return min(reversed(HALF_LIVES), key=error)


def best_shares(daily: DataFrame, cutoff: dt.date, days: int, totals: list[float]) -> tuple[float, float]:
    """The half-life and pull of shares that best forecast products over the last ``days`` before ``cutoff``."""
    tried = product_forecasts(daily, cutoff - dt.timedelta(days), totals).join(daily, ["product_id", "date"], "left")
    error = F.sum(F.pow(F.col("expected") - F.coalesce("units", F.lit(0)), F.lit(2)))
    best = tried.groupBy("half_life", "pull").agg(error.alias("error")).orderBy("error", F.desc("half_life"), F.desc("pull")).first()
    return (best.half_life, best.pull) if best else (HALF_LIVES[-1], PULLS[-1])


def product_demand_forecast(delivery_orders: DataFrame, user_actions: DataFrame, cutoff: dt.date = dt.date(2022, 9, 8), days: int = 7) -> DataFrame:
    """Expected units, with fractions, of every product sold before ``cutoff`` on each of the ``days`` from it on.

    Orders and events from ``cutoff`` on are never read.  Without earlier
    days to try settings on, the steadiest ones are used.
    """
    daily = checkpointed(daily_units(delivery_orders, user_actions, cutoff))
    # One number for each day.
    totals = {r.date: r.units for r in daily.groupBy("date").agg(F.sum("units").alias("units")).collect()}
    fading = best_total(totals, cutoff, days)
    start = cutoff - dt.timedelta(days)
    half_life, pull = best_shares(daily, cutoff, days, total_forecast(totals, start, days, fading))
    expected = product_forecasts(daily, cutoff, total_forecast(totals, cutoff, days, fading))
    chosen = expected.filter((F.col("half_life") == half_life) & (F.col("pull") == pull))
    return chosen.select("product_id", "date", F.col("expected").alias("units"))
