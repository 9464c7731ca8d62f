"""Couriers at an order's time on made-up events at the exact ends of their duty."""

from deliverlens.plans import operations
from deliverlens.plans.operations import courier_state_at_order


def test_ends_of_duty_and_of_deliveries(spark):
    at = lambda time: f"2024-05-01 {time}"
    events = [
        (1, 10, "accept_order", at("23:00:00")), (1, 10, "accept_order", at("23:00:00")), (1, 10, "deliver_order", at("23:30:00")),
        (2, 11, "accept_order", at("23:10:00")), (2, 12, "accept_order", at("22:50:00")), (2, 12, "deliver_order", at("22:00:00")),
        (3, 13, "Accept_order", at("23:10:00")), (4, 10, "deliver_order", at("23:20:00")),
    ]
    log = spark.createDataFrame(events, "courier_id bigint, order_id bigint, action string, time string").selectExpr("courier_id", "order_id", "action", "cast(time as timestamp_ntz) time")
    placed = {1: at("21:59:59"), 2: at("23:00:00"), 3: at("23:29:59.999999"), 4: at("23:30:00"), 5: "2024-05-02 01:10:00", 6: "2024-05-02 01:10:00.000001", 7: "2024-05-02 01:30:00", 8: "2024-05-02 02:00:00", 10: at("23:01:30")}
    orders = spark.createDataFrame(list(placed.items()), "order_id bigint, time string").selectExpr("order_id", "cast(time as timestamp_ntz) creation_time")
    found = {r.order_id: (r.busy_couriers, r.free_couriers) for r in courier_state_at_order(orders, log).collect()}
    assert found == {1: (0, 0), 2: (1, 1), 3: (2, 1), 4: (1, 2), 5: (1, 2), 6: (0, 2), 7: (0, 1), 8: (0, 0), 10: (1, 1)}
    waits = {r.order_id: r.wait_minutes for r in courier_state_at_order(orders, log).collect()}
    assert waits.pop(10) == -1.5 and set(waits.values()) == {None}


def test_events_of_a_busy_courier_make_few_intervals(spark, monkeypatch):
    """Made-up log: one courier with 60 deliveries in an hour is on duty once."""
    log = spark.range(60).selectExpr("1L courier_id", "id order_id", "'deliver_order' action", "timestamp_ntz '2024-05-01 10:00:00' + make_dt_interval(0, 0, id) time")
    orders = spark.sql("select 1L order_id, timestamp_ntz '2024-05-01 12:58:59' creation_time")
    sizes, whole = [], operations.carried_by_hour
    monkeypatch.setattr(operations, "carried_by_hour", lambda carried: sizes.append(carried.count()) or whole(carried))
    assert [(r.busy_couriers, r.free_couriers) for r in courier_state_at_order(orders, log).collect()] == [(0, 1)]
    assert sizes == [1, 0]
