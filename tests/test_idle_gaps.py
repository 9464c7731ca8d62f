"""Idle gaps on hand-built rows, including waits that cross clock hours."""

import datetime as dt

from deliverlens.plans.operations import courier_idle_gaps

T = dt.datetime


def test_gaps_to_next_acceptance(spark):
    # Made-up courier events for the test.
    events = [
        (1, 1, "accept_order", T(2022, 8, 1, 9, 0)),
        (1, 1, "deliver_order", T(2022, 8, 1, 9, 30)),
        (1, 2, "accept_order", T(2022, 8, 1, 9, 40)),  # 10 minutes, same hour
        (1, 2, "deliver_order", T(2022, 8, 1, 10, 50)),
        (1, 2, "deliver_order", T(2022, 8, 1, 10, 50)),  # repeated delivery row
        (1, 3, "accept_order", T(2022, 8, 1, 13, 5)),  # 135 minutes, three hours later
        (1, 3, "deliver_order", T(2022, 8, 1, 13, 30)),
        (1, 4, "accept_order", T(2022, 8, 1, 13, 30)),  # accepted at the delivery instant
        (1, 4, "deliver_order", T(2022, 8, 1, 23, 50)),  # next acceptance is after midnight
        (1, 5, "accept_order", T(2022, 8, 2, 0, 10)),
        (1, 5, "deliver_order", T(2022, 8, 2, 0, 40)),  # shift ends
        (2, 6, "accept_order", T(2022, 8, 1, 12, 0)),
        (2, 6, "deliver_order", T(2022, 8, 1, 12, 20)),
    ]
    df = spark.createDataFrame(events, "courier_id long, order_id long, action string, time timestamp_ntz")
    rows = {(r.courier_id, r.date): r for r in courier_idle_gaps(df).collect()}
    assert set(rows) == {(1, dt.date(2022, 8, 1)), (1, dt.date(2022, 8, 2)), (2, dt.date(2022, 8, 1))}
    first = rows[(1, dt.date(2022, 8, 1))]
    assert (first.gaps, first.idle_minutes, first.longest_gap_minutes) == (3, 145.0, 135.0)
    second = rows[(1, dt.date(2022, 8, 2))]
    assert (second.gaps, second.idle_minutes, second.longest_gap_minutes) == (0, 0.0, None)
    other = rows[(2, dt.date(2022, 8, 1))]
    assert (other.gaps, other.longest_gap_minutes) == (0, None)
