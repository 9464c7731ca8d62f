"""Acceptance-to-delivery durations of orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deliverlens.functions.dates import day, micros_between, minutes_between
from deliverlens.sources.schemas import ACCEPT_ORDER, DELIVER_ORDER


def event_span(events: DataFrame, key: str, start_action: str, end_action: str) -> DataFrame:
    """Per ``key``: earliest ``start_action`` time and latest ``end_action`` time."""
    return events.groupBy(key).agg(
        F.min(F.when(F.col("action") == start_action, F.col("time"))).alias("started_at"),
        F.max(F.when(F.col("action") == end_action, F.col("time"))).alias("ended_at"),
    )


def order_delivery_duration(courier_actions: DataFrame) -> DataFrame:
    """Per order in the courier log: first acceptance, last delivery and the minutes between.

    Times are taken across all couriers; ``minutes`` is exact to the
    microsecond and NULL when either event is missing.
    """
    span = event_span(courier_actions, "order_id", ACCEPT_ORDER, DELIVER_ORDER)
    return span.select(
        "order_id",
        F.col("started_at").alias("accepted_at"),
        F.col("ended_at").alias("delivered_at"),
        minutes_between("started_at", "ended_at").alias("minutes"),
        day("started_at").alias("accept_date"),
        micros_between("started_at", "ended_at").alias("micros"),
    )
