"""The demand forecast against what was sold, and on series made up here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from deliverlens.plans import demand
from deliverlens.sources.tables import load_tables

CUTOFF = dt.date(2022, 9, 8)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_error_is_below_that_of_last_week(spark, data_root, size):
    t = load_tables(spark, str(data_root / size))
    out = demand.product_demand_forecast(t.delivery_orders, t.user_actions).cache()
    before = demand.daily_units(t.delivery_orders, t.user_actions, CUTOFF).select("product_id").distinct()
    assert out.count() == out.select("product_id", "date").distinct().count() == 7 * before.count()
    assert out.filter("not units >= 0").count() == 0
    sold = demand.daily_units(t.delivery_orders, t.user_actions, dt.date(2100, 1, 1))
    last_week = sold.select("product_id", F.date_add("date", 7).alias("date"), F.col("units").alias("repeat"))
    both = out.withColumnRenamed("units", "expected").join(sold, ["product_id", "date"], "left").join(last_week, ["product_id", "date"], "left").fillna(0)
    squared = lambda guess: F.sum(F.pow(F.col(guess) - F.col("units"), F.lit(2))).alias(guess)
    errors = both.agg(squared("expected"), squared("repeat")).first()
    assert errors.expected <= 0.8 * errors.repeat


def test_later_rows_change_nothing(spark, sf0001):
    t = load_tables(spark, sf0001)
    early = lambda rows, time: rows.filter(F.col(time) < F.lit(CUTOFF).cast("timestamp_ntz"))
    rounded = lambda df: sorted((r.product_id, r.date, round(r.units, 9)) for r in df.collect())
    cut = demand.product_demand_forecast(early(t.delivery_orders, "creation_time"), early(t.user_actions, "time"))
    assert rounded(demand.product_demand_forecast(t.delivery_orders, t.user_actions)) == rounded(cut)


def test_total_follows_its_line_and_weekdays():
    start = dt.date(2024, 3, 4)
    series = {start - dt.timedelta(i): 1000 - 10 * i for i in range(1, 29)}
    assert demand.total_forecast(series, start, 3, 64.0) == pytest.approx([1000, 1010, 1020], rel=0.01)
    closed = {d: 0 if d.weekday() == 6 else n for d, n in series.items()}
    week = demand.total_forecast(closed, start, 7, 64.0)
    assert week[6] < 0.6 * min(week[:6])
    assert demand.total_forecast({}, start, 2, 4.0) == [0.0, 0.0]
    assert demand.total_forecast({start - dt.timedelta(1): 5}, start, 1, 4.0)[0] >= 0


def test_products_of_one_day_and_of_none(spark):
    """Made-up orders: one product sold on one day, with a NULL beside it."""
    orders = spark.sql("select 1L as order_id, timestamp_ntz '2022-09-07 10:00:00' as creation_time, array(4L, 4L, null) as product_ids")
    log = spark.createDataFrame([], "user_id bigint, order_id bigint, action string, time timestamp_ntz")
    assert {r.product_id for r in demand.product_demand_forecast(orders, log).collect()} == {4}
    assert demand.product_demand_forecast(orders.limit(0), log).count() == 0
