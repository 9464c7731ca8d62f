"""Models meet their held-out targets and score every row they promise.

Each model trains on ids not ending in 0 and saves its held-out metrics
next to the fitted pipeline; the tests read those metrics back and check
the scored rows against the population they should cover.
"""

import json

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from deliverlens.plans import models, revenue
from deliverlens.sources.tables import load_tables


@pytest.fixture(scope="module")
def t(spark, sf001):
    return load_tables(spark, sf001)


def metrics(spark, path):
    return json.loads(spark.read.json(f"{path}/metrics").first()["metrics"])


def test_cancellation_risk(spark, t, tmp_path):
    path = str(tmp_path / "risk")
    scored = models.cancellation_risk_model(t.delivery_orders, t.products, t.user_actions, path)
    assert scored.columns == ["order_id", "risk"]
    assert scored.count() == t.delivery_orders.count()
    assert scored.select("order_id").distinct().count() == scored.count()
    assert scored.filter((F.col("risk") < 0) | (F.col("risk") > 1) | F.col("risk").isNull()).count() == 0
    m = metrics(spark, path)
    assert m["held_out_auc"] >= 0.54
    assert abs(m["held_out_mean_risk"] - m["held_out_cancel_rate"]) <= 0.02
    PipelineModel.load(f"{path}/model")


def test_delivery_time(spark, t, tmp_path):
    path = str(tmp_path / "delivery")
    scored = models.delivery_time_model(t.courier_actions, t.delivery_orders, t.products, path)
    accepted = t.courier_actions.filter(F.col("action") == "accept_order").select("order_id").distinct()
    assert scored.count() == accepted.count()
    assert scored.join(accepted, "order_id", "left_anti").count() == 0
    assert scored.filter(~(F.col("predicted_minutes") >= 0)).count() == 0
    m = metrics(spark, path)
    assert m["held_out_mae"] < m["held_out_mae_of_mean"]


def test_user_churn(spark, data_root, tmp_path):
    # A few hundred users are held out at sf0.01, too few to measure an
    # AUC to two decimals; sf0.1 holds out enough of them.
    t = load_tables(spark, str(data_root / "sf0.1"))
    path = str(tmp_path / "churn")
    scored = models.user_churn_model(t.user_actions, t.delivery_orders, t.products, model_path=path)
    before = t.user_actions.filter(F.col("time") < F.lit("2022-09-07").cast("timestamp_ntz")).select("user_id").distinct()
    assert scored.count() == before.count()
    assert scored.join(before, "user_id", "left_anti").count() == 0
    assert scored.filter((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)).count() == 0
    assert metrics(spark, path)["held_out_auc"] >= 0.6


def test_revenue_forecast_extends_the_series(t):
    daily = revenue.daily_revenue(t.delivery_orders, t.products, t.user_actions).select("date", "revenue")
    out = models.daily_revenue_forecast(daily, horizon=7).collect()
    observed = daily.orderBy("date").collect()
    assert [r["date"] for r in out[: len(observed)]] == [r["date"] for r in observed]
    future = out[len(observed):]
    assert len(future) == 7 and all(r["is_forecast"] and r["revenue"] is None for r in future)
    assert all(r["predicted_revenue"] is not None and r["predicted_revenue"] >= 0 for r in out)
    days = [(b["date"] - a["date"]).days for a, b in zip(future, future[1:])]
    assert days == [1] * 6 and (future[0]["date"] - observed[-1]["date"]).days == 1


def test_user_segments_cover_every_user(t):
    seg = models.user_segments(t.user_actions, t.delivery_orders, t.products, k=4)
    users = t.user_actions.select("user_id").distinct()
    assert seg.count() == users.count()
    assert seg.join(users, "user_id", "left_anti").count() == 0
    spend = {r["segment"]: r["spend"] for r in seg.groupBy("segment").agg(F.avg("spend").alias("spend")).collect()}
    assert sorted(spend) == [0, 1, 2, 3]
    assert [spend[k] for k in range(4)] == sorted(spend.values())
