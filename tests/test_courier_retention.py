"""Courier retention on hand-built rows: observed couriers only, horizons counted from the first delivery."""

import datetime as dt

from deliverlens.plans.operations import courier_retention

T = dt.datetime


def test_retention_counts_only_observed_couriers(spark):
    # Made-up courier events for the test; the log ends on 2022-08-20.
    events = [
        (1, 1, "deliver_order", T(2022, 8, 1, 10, 0)),  # Monday
        (1, 2, "deliver_order", T(2022, 8, 9, 10, 0)),  # 8 days later
        (2, 3, "accept_order", T(2022, 7, 30, 9, 0)),  # acceptances do not start a courier
        (2, 3, "deliver_order", T(2022, 8, 3, 10, 0)),  # same week, never again
        (3, 4, "deliver_order", T(2022, 8, 15, 10, 0)),  # too young for any horizon
        (4, 5, "accept_order", T(2022, 8, 20, 23, 0)),  # never delivers
    ]
    df = spark.createDataFrame(events, "courier_id long, order_id long, action string, time timestamp_ntz")
    got = {(r.start_week, r.horizon_days): r for r in courier_retention(df, horizons=(7, 14)).collect()}
    first_week = dt.date(2022, 8, 1)
    late_week = dt.date(2022, 8, 15)
    assert set(got) == {(first_week, 7), (first_week, 14), (late_week, 7), (late_week, 14)}
    assert (got[(first_week, 7)].couriers, got[(first_week, 7)].observed, got[(first_week, 7)].retained) == (2, 2, 1)
    assert float(got[(first_week, 7)].retention) == 50.0
    assert (got[(first_week, 14)].observed, got[(first_week, 14)].retained) == (2, 0)
    assert (got[(late_week, 7)].observed, got[(late_week, 7)].retention) == (0, None)
