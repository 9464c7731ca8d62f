"""Shift utilisation against a brute-force union of carrying intervals on hand-built rows."""

import datetime as dt

from deliverlens.plans.operations import courier_shift_utilisation

T = dt.datetime


def brute_force(events):
    """Busy minutes per (courier, date) by merging clipped intervals in plain Python."""
    acc, dlv = {}, {}
    for courier, order, action, time in events:
        table = acc if action == "accept_order" else dlv
        key = (courier, order)
        table[key] = min(table.get(key, time), time)
    pieces = {}
    for key, start in acc.items():
        end = dlv.get(key)
        if end is None or end <= start:
            continue
        day = dt.datetime.combine(start.date(), dt.time())
        while day < end:
            lo, hi = max(start, day), min(end, day + dt.timedelta(days=1))
            if hi > lo:
                pieces.setdefault((key[0], day.date()), []).append((lo, hi))
            day += dt.timedelta(days=1)
    busy = {}
    for k, spans in pieces.items():
        total, cur_lo, cur_hi = dt.timedelta(), None, None
        for lo, hi in sorted(spans):
            if cur_hi is None or lo > cur_hi:
                if cur_hi is not None:
                    total += cur_hi - cur_lo
                cur_lo, cur_hi = lo, hi
            else:
                cur_hi = max(cur_hi, hi)
        total += cur_hi - cur_lo
        busy[k] = round(total.total_seconds() / 60, 2)
    return busy


def test_busy_time_is_the_union_of_intervals(spark):
    # Made-up courier events for the test.
    events = [
        (1, 10, "accept_order", T(2022, 8, 1, 9, 0)),
        (1, 10, "deliver_order", T(2022, 8, 1, 10, 30)),
        (1, 11, "accept_order", T(2022, 8, 1, 9, 15)),  # nested inside order 10
        (1, 11, "deliver_order", T(2022, 8, 1, 9, 45)),
        (1, 12, "accept_order", T(2022, 8, 1, 10, 0)),  # overlaps the end of order 10
        (1, 12, "deliver_order", T(2022, 8, 1, 11, 10)),
        (1, 13, "accept_order", T(2022, 8, 1, 23, 40)),  # carried past midnight
        (1, 13, "deliver_order", T(2022, 8, 2, 0, 25)),
        (1, 14, "accept_order", T(2022, 8, 2, 8, 0)),  # accepted, never delivered
        (1, 15, "deliver_order", T(2022, 8, 2, 7, 0)),  # delivered before acceptance
        (1, 15, "accept_order", T(2022, 8, 2, 7, 30)),
        (1, 16, "accept_order", T(2022, 8, 2, 12, 0)),
        (1, 16, "accept_order", T(2022, 8, 2, 12, 5)),  # repeated acceptance
        (1, 16, "deliver_order", T(2022, 8, 2, 12, 40)),
        (2, 16, "accept_order", T(2022, 8, 2, 12, 50)),  # the same order with another courier
        (2, 16, "deliver_order", T(2022, 8, 2, 13, 20)),
        (2, 17, "accept_order", T(2022, 8, 3, 5, 0)),  # spans several clock hours
        (2, 17, "deliver_order", T(2022, 8, 3, 8, 0)),
    ]
    df = spark.createDataFrame(events, "courier_id long, order_id long, action string, time timestamp_ntz")
    rows = {(r.courier_id, r.date): r for r in courier_shift_utilisation(df).collect()}
    expected = brute_force(events)
    assert set(rows) == {(1, dt.date(2022, 8, 1)), (1, dt.date(2022, 8, 2)), (2, dt.date(2022, 8, 2)), (2, dt.date(2022, 8, 3))}
    for key, row in rows.items():
        assert row.busy_minutes == expected.get(key, 0.0), key
    first = rows[(1, dt.date(2022, 8, 1))]
    assert first.busy_minutes == 130.0 + 20.0
    assert first.shift_start == T(2022, 8, 1, 9, 0) and first.shift_end == T(2022, 8, 2, 0, 0)
    assert first.delivered_orders == 3
    second = rows[(1, dt.date(2022, 8, 2))]
    assert second.shift_start == T(2022, 8, 2, 0, 0) and second.shift_end == T(2022, 8, 2, 12, 40)
    assert second.busy_minutes == 25.0 + 40.0 and second.delivered_orders == 2
    assert rows[(2, dt.date(2022, 8, 3))].busy_minutes == 180.0
    assert float(rows[(2, dt.date(2022, 8, 3))].utilisation) == 100.0
