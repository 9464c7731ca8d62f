"""Customer lifetime value: who is still a customer, and what they will order next week.

A customer buys at a steady rate until they leave for good, which nobody
sees.  Rates of buying and of leaving differ between customers: the model
has a class for each pair on a grid, and the shares of the classes are
fitted by maximum likelihood (expectation-maximisation) on each customer's
number of orders, time between the first and the last, and time since the
first.  A customer's own orders then tell how likely each class is.

The expected orders are corrected by a straight line, learned by
forecasting the last days before the cut-off from those before them.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deliverlens.functions.dates import micros_between
from deliverlens.operators.orders import exclude_cancelled, order_totals
from deliverlens.plans.models import SEED
from deliverlens.sources.schemas import CREATE_ORDER
from deliverlens.sources.sinks import checkpointed

#: Orders and departures a day: one class of customers for each pair.
BUYING, LEAVING = (a.ravel() for a in np.meshgrid(np.geomspace(0.005, 8, 24), np.geomspace(0.0005, 1, 8)))
#: Steps of the fit, and orders of mean value that a customer's own mean order value is drawn towards.
STEPS, USUAL_ORDERS = 200, 10


def order_history(delivery_orders: DataFrame, products: DataFrame, user_actions: DataFrame, until: dt.date) -> DataFrame:
    """Each customer's ``orders``, ``spend``, and days from the first order to the last (``active``) and to ``until`` (``known``).

    Only what was created, logged and not cancelled before ``until`` counts.
    """
    end = F.lit(until).cast("timestamp_ntz")
    log = user_actions.filter(F.col("time") < end)
    owned = exclude_cancelled(log.filter(F.col("action") == CREATE_ORDER), log).select("user_id", "order_id").distinct()
    placed = delivery_orders.filter(F.col("creation_time") < end)
    values = order_totals(placed, products).select("order_id", F.col("order_value").cast("double").alias("value"))
    orders = owned.join(placed.select("order_id", "creation_time"), "order_id").join(values, "order_id", "left")
    days = lambda a, b: micros_between(a, b) / 86_400_000_000.0
    first, last = F.min("creation_time"), F.max("creation_time")
    return orders.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("value"), F.lit(0.0)).alias("spend"),
        days(first, last).alias("active"), days(first, end).alias("known"),
    )


def class_chances(orders: np.ndarray, active: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How well each class explains each customer, up to a factor, and the chance that such a customer hasn't left."""
    orders, active, known = (np.asarray(a, float)[:, None] for a in (orders, active, known))
    either = BUYING + LEAVING
    staying = BUYING / either * np.exp(-either * (known - active))
    left = LEAVING / either
    fit = (orders - 1) * np.log(BUYING) - either * active + np.log(staying + left)
    return np.exp(fit - fit.max(axis=1, keepdims=True)), staying / (staying + left)


def fit_classes(history: DataFrame, sample_users: int) -> np.ndarray:
    """Shares of the classes, fitted on ``sample_users`` customers, chosen by a hash of their id."""
    sample = history.orderBy(F.xxhash64(F.lit(SEED), "user_id"), "user_id").limit(sample_users).select("orders", "active", "known").toPandas()
    shares = np.full(len(BUYING), 1 / len(BUYING))
    if len(sample):
        likelihood, _ = class_chances(sample.orders, sample.active, sample.known)
        for _ in range(STEPS):
            belongs = likelihood * shares
            shares = (belongs / belongs.sum(axis=1, keepdims=True)).mean(axis=0)
    return shares


def with_expectations(history: DataFrame, days: int, sample_users: int) -> DataFrame:
    """``history`` with ``alive``, the chance of another order ever, and ``expected`` orders in the next ``days`` days."""
    shares = fit_classes(history, sample_users)
    ahead = BUYING / LEAVING * (1 - np.exp(-LEAVING * days))

    def expect(orders: pa.Array, active: pa.Array, known: pa.Array) -> pa.Array:
        likelihood, staying = class_chances(*(c.to_numpy(zero_copy_only=False) for c in (orders, active, known)))
        belongs = likelihood * shares
        there = belongs / belongs.sum(axis=1, keepdims=True) * staying
        return pa.StructArray.from_arrays([pa.array(np.clip(there @ (BUYING / (BUYING + LEAVING)), 0, 1)), pa.array(there @ ahead)], names=["alive", "expected"])

    return history.withColumn("e", F.arrow_udf(expect, "alive double, expected double")("orders", "active", "known")).select(*history.columns, "e.*")


def customer_lifetime_value(
    delivery_orders: DataFrame, user_actions: DataFrame, products: DataFrame, cutoff: dt.date = dt.date(2022, 9, 7), days: int = 7, sample_users: int = 20_000
) -> DataFrame:
    """``alive``, ``expected_orders`` and ``expected_spend`` of every customer for the ``days`` from ``cutoff`` on.

    Nothing from ``cutoff`` on is read.  Class shares are fitted on at most
    ``sample_users`` customers; the correction and the scores take all.
    """
    start = cutoff - dt.timedelta(days)
    history = checkpointed(order_history(delivery_orders, products, user_actions, cutoff))
    before = checkpointed(order_history(delivery_orders, products, user_actions, start))
    recent = delivery_orders.filter(F.col("creation_time") >= F.lit(start).cast("timestamp_ntz"))
    came = order_history(recent, products, user_actions, cutoff).select("user_id", F.col("orders").alias("came"))
    tried = with_expectations(before, days, sample_users).join(came, "user_id", "left").select("expected", F.coalesce("came", F.lit(0)).alias("came"))
    line = tried.agg(F.regr_slope("came", "expected").alias("slope"), F.regr_intercept("came", "expected").alias("base")).first()
    # Without earlier customers to learn from, the expectation stands as it is.
    slope, base = (1.0, 0.0) if line.slope is None else (max(line.slope, 0.0), line.base)

    usual = history.agg((F.sum("spend") / F.sum("orders")).alias("value")).first().value or 0.0
    value = (F.col("spend") + USUAL_ORDERS * usual) / (F.col("orders") + USUAL_ORDERS)
    expected = F.greatest(F.lit(0.0), F.col("expected") * slope + base)
    scored = with_expectations(history, days, sample_users)
    return scored.select("user_id", "alive", expected.alias("expected_orders"), (expected * value).alias("expected_spend"))
