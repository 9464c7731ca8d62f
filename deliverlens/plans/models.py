"""Predictive models trained with Spark ML on features built by Spark jobs.

Each model follows the same protocol: features are computed as
DataFrame jobs over the full tables, rows whose id does not end in 0
train the model and rows whose id ends in 0 are held out, the fitted
pipeline is saved together with its held-out metrics, and every row is
scored.  Features use only what is known at the moment of prediction.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deliverlens.functions.dates import day, iso_weekday, minutes_between
from deliverlens.operators.durations import order_delivery_duration
from deliverlens.operators.history import earlier_counts
from deliverlens.operators.orders import (
    cancelled_order_ids,
    exclude_cancelled,
    order_totals,
    priced,
    unit_counts,
)
from deliverlens.sources.schemas import ACCEPT_ORDER, CANCEL_ORDER, CREATE_ORDER, DELIVER_ORDER
from deliverlens.sources.sinks import checkpointed, write_table

SEED = 42


def held_out(id_col: str) -> F.Column:
    """Rows whose id ends in 0 are held out for evaluation."""
    return (F.col(id_col) % 10) == 0


def save_model(spark: SparkSession, model: PipelineModel, path: str, metrics: dict) -> None:
    """Save the fitted pipeline and its held-out metrics next to it."""
    model.write().overwrite().save(f"{path}/model")
    spark.createDataFrame([(json.dumps(metrics, sort_keys=True),)], "metrics string").write.mode(
        "overwrite"
    ).json(f"{path}/metrics")


def save_scores(scores: DataFrame, path: str | None) -> DataFrame:
    """``scores`` written as a table beside the model and read back, if there is a ``path``."""
    if path is None:
        return scores
    write_table(scores, f"{path}/scores")
    return scores.sparkSession.read.parquet(f"{path}/scores")


def _auc(scored: DataFrame, label: str, raw: str = "rawPrediction") -> float:
    return BinaryClassificationEvaluator(labelCol=label, rawPredictionCol=raw).evaluate(scored)


# Cancellation risk -----------------------------------------------------------


def order_features(delivery_orders: DataFrame, products: DataFrame, user_actions: DataFrame) -> DataFrame:
    """Per order, what is known when it is created, and the cancellation label.

    Basket size, priced value and unknown items come from the basket;
    the customer's earlier orders and earlier cancellations are counted
    strictly before the creation time.  An order's customer comes from its
    creation event alone, since a cancellation event would reveal the label.
    """
    units = priced(unit_counts(delivery_orders, ("order_id",)), products, "left")
    basket = units.groupBy("order_id").agg(
        F.sum("units").alias("basket_size"),
        F.coalesce(F.sum("value"), F.lit(0)).cast("double").alias("order_value"),
        F.sum(F.when(F.col("known").isNull(), F.col("units")).otherwise(0)).alias("unknown_items"),
    )
    owners = user_actions.groupBy("order_id").agg(
        F.min(F.when(F.col("action") == CREATE_ORDER, F.col("user_id"))).alias("user_id")
    )
    orders = (
        delivery_orders.select("order_id", "creation_time")
        .join(owners, "order_id", "left")
        .join(basket, "order_id", "left")
        .join(cancelled_order_ids(user_actions).withColumn("cancelled", F.lit(1.0)), "order_id", "left")
    )
    marks = orders.filter(F.col("user_id").isNotNull()).select(
        "user_id", F.col("creation_time").alias("t"), F.lit(1).alias("tie"), "order_id",
        F.lit(1).alias("order_mark"), F.lit(0).alias("cancel_mark"),
    ).unionByName(
        user_actions.filter(F.col("action") == CANCEL_ORDER).select(
            "user_id", F.col("time").alias("t"), F.lit(0).alias("tie"), F.lit(None).cast("bigint").alias("order_id"),
            F.lit(0).alias("order_mark"), F.lit(1).alias("cancel_mark"),
        )
    )
    history = (
        earlier_counts(marks, "user_id", ["t", "tie", "order_id"], ["order_mark", "cancel_mark"])
        .filter(F.col("order_mark") == 1)
        .select("order_id", F.col("earlier_order_mark").alias("earlier_orders"),
                F.col("earlier_cancel_mark").alias("earlier_cancellations"))
    )
    hour = F.hour("creation_time")
    return orders.join(history, "order_id", "left").select(
        "order_id",
        hour.cast("double").alias("hour"),
        (iso_weekday(day("creation_time")) - 1).cast("double").alias("weekday"),
        ((hour < 6) | (hour >= 23)).cast("double").alias("night"),
        F.coalesce("basket_size", F.lit(0)).cast("double").alias("basket_size"),
        F.log1p(F.coalesce("order_value", F.lit(0.0))).alias("log_value"),
        F.coalesce("unknown_items", F.lit(0)).cast("double").alias("unknown_items"),
        F.coalesce("earlier_orders", F.lit(0)).cast("double").alias("earlier_orders"),
        F.coalesce("earlier_cancellations", F.lit(0)).cast("double").alias("earlier_cancellations"),
        F.coalesce("cancelled", F.lit(0.0)).alias("label"),
    )


def cancellation_risk_model(
    delivery_orders: DataFrame, products: DataFrame, user_actions: DataFrame, model_path: str | None = None
) -> DataFrame:
    """Probability that each order gets cancelled, scored for every order.

    A logistic regression over one-hot hour and weekday plus basket and
    history features; its mean score matches the training cancellation
    rate, and the held-out AUC and mean risk are saved with the model.
    """
    spark = delivery_orders.sparkSession
    data = checkpointed(order_features(delivery_orders, products, user_actions))
    encoder = OneHotEncoder(inputCols=["hour", "weekday"], outputCols=["hour_vec", "weekday_vec"])
    numeric = ["night", "basket_size", "log_value", "unknown_items", "earlier_orders", "earlier_cancellations"]
    assembler = VectorAssembler(inputCols=["hour_vec", "weekday_vec", *numeric], outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001)
    model = Pipeline(stages=[encoder, assembler, scaler, lr]).fit(data.filter(~held_out("order_id")))
    scored = model.transform(data).withColumn("risk", vector_to_array("probability")[1])
    if model_path:
        test = scored.filter(held_out("order_id"))
        stats = test.agg(F.avg("risk").alias("mean_risk"), F.avg("label").alias("rate")).first()
        save_model(spark, model, model_path, {
            "held_out_auc": _auc(test, "label"),
            "held_out_mean_risk": stats["mean_risk"],
            "held_out_cancel_rate": stats["rate"],
        })
    return save_scores(scored.select("order_id", F.col("risk").cast("double")), model_path)


# Delivery time ---------------------------------------------------------------


def delivery_features(courier_actions: DataFrame, delivery_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Per accepted order, what is known at acceptance, and the minutes to delivery when known."""
    spans = order_delivery_duration(courier_actions).filter(F.col("accepted_at").isNotNull())
    first_courier = (
        courier_actions.filter(F.col("action") == ACCEPT_ORDER)
        .groupBy("order_id")
        .agg(F.min_by("courier_id", F.struct("time", "courier_id")).alias("courier_id"))
    )
    units = priced(unit_counts(delivery_orders, ("order_id",)), products, "left").groupBy("order_id").agg(
        F.sum("units").alias("basket_size"), F.coalesce(F.sum("value"), F.lit(0)).cast("double").alias("order_value")
    )
    accepted = spans.join(first_courier, "order_id", "left")
    marks = accepted.filter(F.col("courier_id").isNotNull()).select(
        "courier_id", F.col("accepted_at").alias("t"), F.lit(1).alias("tie"), "order_id",
        F.lit(0).alias("delivery_mark"),
    ).unionByName(
        courier_actions.filter(F.col("action") == DELIVER_ORDER).select(
            "courier_id", F.col("time").alias("t"), F.lit(0).alias("tie"),
            F.lit(None).cast("bigint").alias("order_id"), F.lit(1).alias("delivery_mark"),
        )
    )
    history = (
        earlier_counts(marks, "courier_id", ["t", "tie", "order_id"], ["delivery_mark"])
        .filter(F.col("order_id").isNotNull())
        .select("order_id", F.col("earlier_delivery_mark").alias("earlier_deliveries"))
    )
    return accepted.join(units, "order_id", "left").join(history, "order_id", "left").select(
        "order_id",
        F.coalesce("basket_size", F.lit(0)).cast("double").alias("basket_size"),
        F.log1p(F.coalesce("order_value", F.lit(0.0))).alias("log_value"),
        F.hour("accepted_at").cast("double").alias("hour"),
        (iso_weekday(day("accepted_at")) - 1).cast("double").alias("weekday"),
        F.log1p(F.coalesce("earlier_deliveries", F.lit(0))).alias("log_earlier_deliveries"),
        F.col("minutes").alias("label"),
    )


def delivery_time_model(
    courier_actions: DataFrame, delivery_orders: DataFrame, products: DataFrame, model_path: str | None = None
) -> DataFrame:
    """Expected minutes from acceptance to delivery for every accepted order.

    Gradient-boosted trees with absolute loss (the metric is mean
    absolute error); the held-out error and that of predicting the
    training mean are saved with the model.
    """
    spark = courier_actions.sparkSession
    data = checkpointed(delivery_features(courier_actions, delivery_orders, products))
    cols = ["basket_size", "log_value", "hour", "weekday", "log_earlier_deliveries"]
    gbt = GBTRegressor(featuresCol="features", labelCol="label", lossType="absolute", maxIter=30, maxDepth=5, seed=SEED)
    pipeline = Pipeline(stages=[VectorAssembler(inputCols=cols, outputCol="features"), gbt])
    train = data.filter(~held_out("order_id") & F.col("label").isNotNull())
    model = pipeline.fit(train)
    scored = model.transform(data).withColumn("predicted_minutes", F.greatest(F.col("prediction"), F.lit(0.0)))
    if model_path:
        mean = train.agg(F.avg("label")).first()[0]
        test = scored.filter(held_out("order_id") & F.col("label").isNotNull())
        err = test.agg(
            F.avg(F.abs(F.col("predicted_minutes") - F.col("label"))).alias("mae"),
            F.avg(F.abs(F.lit(mean) - F.col("label"))).alias("baseline"),
        ).first()
        save_model(spark, model, model_path, {"held_out_mae": err["mae"], "held_out_mae_of_mean": err["baseline"]})
    return save_scores(scored.select("order_id", F.col("predicted_minutes").cast("double")), model_path)


# Churn -----------------------------------------------------------------------


def user_features(
    user_actions: DataFrame, delivery_orders: DataFrame, products: DataFrame, cutoff: dt.date | str, horizon_days: int
) -> DataFrame:
    """Per user active before ``cutoff``: recency, frequency, spend, cancellations, tenure and the label.

    Features read only rows before the cutoff; an order counts as valid
    for the features if no cancellation was seen before the cutoff.  The
    label is "no valid order in [cutoff, cutoff + horizon)", judged with
    every cancellation.
    """
    start = F.lit(cutoff).cast("timestamp_ntz")
    end = start + F.make_dt_interval(F.lit(horizon_days))
    before = user_actions.filter(F.col("time") < start)
    known_cancels = before.filter(F.col("action") == CANCEL_ORDER).select("order_id").distinct()
    creates = before.filter(F.col("action") == CREATE_ORDER)
    valid_before = creates.join(known_cancels, "order_id", "left_anti").select("user_id", "order_id").distinct()
    values = order_totals(delivery_orders, products).select("order_id", "order_value")
    spend = valid_before.join(values, "order_id", "left").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("frequency"), F.coalesce(F.sum("order_value"), F.lit(0)).cast("double").alias("spend")
    )
    week_ago = start - F.make_dt_interval(F.lit(7))
    three_ago = start - F.make_dt_interval(F.lit(3))
    recent = valid_before.join(creates.select("order_id", "user_id", "time"), ["user_id", "order_id"]).groupBy(
        "user_id", "order_id"
    ).agg(F.min("time").alias("t")).groupBy("user_id").agg(
        F.count_if(F.col("t") >= week_ago).alias("orders_7d"),
        F.count_if(F.col("t") >= three_ago).alias("orders_3d"),
    )
    base = before.groupBy("user_id").agg(
        F.max("time").alias("last_time"),
        F.min("time").alias("first_time"),
        F.count_if(F.col("action") == CANCEL_ORDER).alias("cancellations"),
        F.count_distinct(day("time")).alias("active_days"),
    )
    future = exclude_cancelled(
        user_actions.filter((F.col("action") == CREATE_ORDER) & (F.col("time") >= start) & (F.col("time") < end)),
        user_actions,
    ).select("user_id").distinct().withColumn("returned", F.lit(True))
    cutoff_day = F.lit(cutoff).cast("date")
    hours_since = minutes_between(F.col("last_time"), start) / 60.0
    tenure = F.datediff(cutoff_day, day("first_time")).cast("double") + 1.0
    return (
        base.join(spend, "user_id", "left")
        .join(recent, "user_id", "left")
        .join(future, "user_id", "left")
        .select(
            "user_id",
            F.log1p(hours_since).alias("log_hours_since_last"),
            F.log1p(F.coalesce("frequency", F.lit(0))).alias("log_frequency"),
            F.log1p(F.coalesce("spend", F.lit(0.0))).alias("log_spend"),
            F.log1p("cancellations").alias("log_cancellations"),
            F.log(tenure).alias("log_tenure"),
            F.log1p(F.coalesce("orders_7d", F.lit(0))).alias("log_orders_7d"),
            F.log1p(F.coalesce("orders_3d", F.lit(0))).alias("log_orders_3d"),
            (F.col("active_days") / tenure).alias("active_day_share"),
            (F.coalesce("frequency", F.lit(0)) / tenure).alias("orders_per_day"),
            F.when(F.col("returned"), 0.0).otherwise(1.0).alias("label"),
        )
    )


def user_churn_model(
    user_actions: DataFrame,
    delivery_orders: DataFrame,
    products: DataFrame,
    cutoff: dt.date | str = "2022-09-07",
    horizon_days: int = 7,
    model_path: str | None = None,
) -> DataFrame:
    """Chance that each user active before ``cutoff`` places no valid order in the next week.

    A regularised logistic regression over standardised recency,
    frequency, spend, cancellation, tenure and recent-activity features.
    """
    spark = user_actions.sparkSession
    data = checkpointed(user_features(user_actions, delivery_orders, products, cutoff, horizon_days))
    cols = [
        "log_hours_since_last",
        "log_frequency",
        "log_spend",
        "log_cancellations",
        "log_tenure",
        "log_orders_7d",
        "log_orders_3d",
        "active_day_share",
        "orders_per_day",
    ]
    stages = [
        VectorAssembler(inputCols=cols, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
    ]
    model = Pipeline(stages=stages).fit(data.filter(~held_out("user_id")))
    scored = model.transform(data).withColumn("churn_probability", vector_to_array("probability")[1])
    if model_path:
        save_model(spark, model, model_path, {"held_out_auc": _auc(scored.filter(held_out("user_id")), "label")})
    return save_scores(scored.select("user_id", F.col("churn_probability").cast("double")), model_path)


# Revenue forecast ------------------------------------------------------------


def daily_revenue_forecast(daily: DataFrame, horizon: int = 7) -> DataFrame:
    """Forecast ``horizon`` days after the last date of a (date, revenue) series.

    A linear trend with a weekday effect is fitted on the observed days;
    each output row holds the date, the observed revenue (NULL for future
    days), the model value and whether the row is a forecast.  The series
    has one row per day, so the fit runs on a small frame.
    """
    daily = checkpointed(daily)
    observed = daily.filter(F.col("revenue").isNotNull())
    first = observed.agg(F.min("date")).first()[0]
    last = observed.agg(F.max("date")).first()[0]
    if first is None:
        return daily.sparkSession.createDataFrame(
            [], "date date, revenue decimal(38,2), predicted_revenue decimal(38,2), is_forecast boolean"
        )
    future = daily.sparkSession.createDataFrame(
        [(last + dt.timedelta(days=i),) for i in range(1, horizon + 1)], "date date"
    ).withColumn("revenue", F.lit(None).cast("decimal(38,2)"))
    frame = observed.select("date", F.col("revenue").cast("decimal(38,2)")).unionByName(future).select(
        "date",
        "revenue",
        F.datediff("date", F.lit(first)).cast("double").alias("t"),
        (iso_weekday("date") - 1).cast("double").alias("weekday"),
    )
    stages = [
        OneHotEncoder(inputCols=["weekday"], outputCols=["weekday_vec"], dropLast=True),
        VectorAssembler(inputCols=["t", "weekday_vec"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="y", regParam=0.01),
    ]
    train = frame.filter(F.col("revenue").isNotNull()).withColumn("y", F.col("revenue").cast("double"))
    model = Pipeline(stages=stages).fit(train)
    return (
        model.transform(frame)
        .select(
            "date",
            "revenue",
            F.round(F.greatest(F.col("prediction"), F.lit(0.0)), 2).cast("decimal(38,2)").alias("predicted_revenue"),
            F.col("revenue").isNull().alias("is_forecast"),
        )
        .orderBy("date")
    )


# Segments --------------------------------------------------------------------


def user_segments(
    user_actions: DataFrame, delivery_orders: DataFrame, products: DataFrame, k: int = 4, as_of: dt.date | str | None = None
) -> DataFrame:
    """Cluster users into ``k`` segments by recency, frequency and spend with k-means.

    Recency is days from the user's last row to ``as_of`` (default: the
    last date in the log); frequency counts valid orders; spend sums
    their values.  Features are log-scaled and standardised; segments
    are numbered by increasing mean spend so labels are stable.
    """
    from deliverlens.operators.orders import valid_creations

    ref = F.lit(as_of).cast("date") if as_of else None
    orders = valid_creations(user_actions).select("user_id", "order_id").distinct()
    values = order_totals(delivery_orders, products).select("order_id", "order_value")
    money = orders.join(values, "order_id", "left").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("frequency"), F.coalesce(F.sum("order_value"), F.lit(0)).alias("spend")
    )
    last = user_actions.groupBy("user_id").agg(F.max("time").alias("last_time"))
    if ref is None:
        ref = F.lit(user_actions.agg(F.max("time")).first()[0]).cast("date")
    rfm = last.join(money, "user_id", "left").select(
        "user_id",
        F.datediff(ref, day("last_time")).alias("recency_days"),
        F.coalesce("frequency", F.lit(0)).cast("bigint").alias("frequency"),
        F.coalesce("spend", F.lit(0)).cast("decimal(38,2)").alias("spend"),
    )
    feats = checkpointed(rfm.select(
        "*",
        F.log1p(F.greatest(F.col("recency_days"), F.lit(0))).alias("r"),
        F.log1p("frequency").alias("f"),
        F.log1p(F.col("spend").cast("double")).alias("m"),
    ))
    stages = [
        VectorAssembler(inputCols=["r", "f", "m"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        KMeans(featuresCol="features", k=k, seed=SEED, predictionCol="cluster"),
    ]
    clustered = Pipeline(stages=stages).fit(feats).transform(feats)
    order = clustered.groupBy("cluster").agg(F.avg(F.col("spend").cast("double")).alias("_mean"))
    # One row per cluster: k rows, so the window and the broadcast are tiny.
    ranks = order.select(
        "cluster", (F.row_number().over(Window.orderBy("_mean", "cluster")) - 1).alias("segment")
    )
    return clustered.join(F.broadcast(ranks), "cluster").select(
        "user_id", F.col("segment").cast("int"), "recency_days", "frequency", "spend"
    )
