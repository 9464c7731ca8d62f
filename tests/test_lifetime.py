"""Expected orders and spend against what customers did in the week after the cut-off."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from deliverlens.plans import lifetime
from deliverlens.operators.orders import exclude_cancelled, order_totals
from deliverlens.sources.tables import load_tables

CUTOFF = dt.date(2022, 9, 7)


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1", "odd"])
def test_errors_are_below_those_of_the_mean(spark, data_root, size):
    t = load_tables(spark, str(data_root / size))
    out = lifetime.customer_lifetime_value(t.delivery_orders, t.user_actions, t.products).cache()
    known = lifetime.order_history(t.delivery_orders, t.products, t.user_actions, CUTOFF).select("user_id")
    assert out.count() == known.count() == out.join(known, "user_id", "left_semi").count() > 1000
    assert out.filter("not (alive between 0 and 1 and expected_orders >= 0 and expected_spend >= 0)").count() == 0
    week = t.delivery_orders.filter("creation_time >= timestamp_ntz '2022-09-07' and creation_time < timestamp_ntz '2022-09-14'")
    owned = exclude_cancelled(t.user_actions.filter("action = 'create_order'").select("user_id", "order_id").distinct(), t.user_actions)
    actual = owned.join(week, "order_id").join(order_totals(week, t.products), "order_id", "left").groupBy("user_id").agg(F.count("*").alias("orders"), F.sum("order_value").cast("double").alias("spend"))
    both = out.join(actual, "user_id", "left").fillna(0).toPandas()
    error = lambda guess, truth: ((both[guess] - both[truth]) ** 2).sum() / ((both[truth] - both[truth].mean()) ** 2).sum()
    assert error("expected_orders", "orders") <= 0.7 and error("expected_spend", "spend") <= 0.95


def test_later_rows_change_nothing(spark, sf0001):
    t = load_tables(spark, sf0001)
    early = lambda rows, time: rows.filter(F.col(time) < F.lit(CUTOFF).cast("timestamp_ntz"))
    rounded = lambda df: sorted((r.user_id, *(round(x, 6) for x in r[1:])) for r in df.collect())
    cut = lifetime.customer_lifetime_value(early(t.delivery_orders, "creation_time"), early(t.user_actions, "time"), t.products)
    assert rounded(lifetime.customer_lifetime_value(t.delivery_orders, t.user_actions, t.products)) == rounded(cut)
    assert lifetime.customer_lifetime_value(t.delivery_orders.limit(0), t.user_actions, t.products).count() == 0


def test_classes_recover_simulated_customers(spark):
    """Made-up customers who buy every second day and stay 20 days on average, seen for 60 days."""
    rng = np.random.default_rng(5)
    rows, alive = [], 0
    for user in range(3000):
        leaves, now, times = rng.exponential(20), 0.0, [0.0]
        while (now := now + rng.exponential(2)) < min(leaves, 60):
            times.append(now)
        alive += leaves > 60
        rows.append((user, len(times), 0.0, times[-1], 60.0))
    history = spark.createDataFrame(rows, "user_id bigint, orders bigint, spend double, active double, known double")
    sums = lifetime.with_expectations(history, 7, 3000).agg(F.sum("alive").alias("alive"), F.sum("expected").alias("expected")).first()
    assert sums.alive == pytest.approx(alive * 0.91, rel=0.15)
    assert sums.expected == pytest.approx(alive * 0.5 * 20 * (1 - np.exp(-7 / 20)), rel=0.15)
