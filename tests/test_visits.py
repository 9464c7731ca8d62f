"""Visits and returns on made-up events, with exact gaps, midnight and equal times."""

from deliverlens.plans.visits import reorder_survival, shopping_sessions


def log(spark, events):
    rows = spark.createDataFrame(events, "user_id bigint, order_id bigint, action string, time string")
    return rows.selectExpr("user_id", "order_id", "action || '_order' as action", "cast(time as timestamp_ntz) as time")


def test_gaps_midnight_and_orders_placed_again(spark):
    day = lambda time: f"2024-02-01 {time}"
    events = [
        (1, 1, "create", day("23:30:00")), (1, 1, "cancel", day("23:40:00")), (1, 2, "create", day("23:59:59")), (1, 2, "create", day("23:59:59")),
        (1, 3, "create", "2024-02-02 00:29:58.999999"), (1, 4, "create", "2024-02-02 00:59:58.999999"), (1, 4, "cancel", "2024-02-02 00:59:58.999999"),
        (2, 5, "create", day("10:00:00")), (2, 5, "cancel", day("10:01:00")), (2, 6, "create", day("10:02:00")), (2, 6, "cancel", "2024-02-09 10:02:00"),
    ]
    found = sorted((r.user_id, str(r.started), str(r.ended)[11:19], r.created, r.cancelled, r.replaced, r.lost) for r in shopping_sessions(log(spark, events)).collect())
    assert found == [
        (1, "2024-02-01 23:30:00", "00:29:58", 3, 1, 1, 0),
        (1, "2024-02-02 00:59:58.999999", "00:59:58", 1, 1, 0, 1),
        (2, "2024-02-01 10:00:00", "10:02:00", 2, 1, 0, 1),
        (2, "2024-02-09 10:02:00", "10:02:00", 0, 1, 0, 1),
    ]


def test_returns_equal_a_worked_table(spark):
    """Six buyers: back after 0, 2 and 2 days; followed for 1, 3 and 5 days without a second order."""
    day = lambda n: f"2024-03-0{n} 12:00:00"
    events = [(1, 10, "create", day(1)), (1, 11, "create", day(1)), (2, 20, "create", day(1)), (2, 21, "create", day(3)), (3, 30, "create", day(2)), (3, 31, "create", day(4)),
              (4, 40, "create", day(5)), (5, 50, "create", day(3)), (6, 60, "create", day(1)), (6, 61, "create", day(2)), (6, 61, "cancel", day(6)), (7, 70, "create", day(6)), (7, 70, "cancel", day(6))]
    members = spark.createDataFrame([(2, "x"), (2, "x"), (3, "y")], "user_id bigint, ads_campaign string")
    nobody = reorder_survival(log(spark, events), members.limit(0)).collect()
    assert [(r.ads_campaign, r.day, r.at_risk, r.returned, round(r.not_returned, 9)) for r in sorted(nobody, key=lambda r: r.day)] == [(None, 0, 6, 1, round(5 / 6, 9)), (None, 2, 4, 2, round(5 / 12, 9))]
    by_campaign = {(r.ads_campaign, r.day): (r.at_risk, r.returned, r.not_returned) for r in reorder_survival(log(spark, events), members).collect()}
    assert by_campaign[("x", 2)] == by_campaign[("y", 2)] == (1, 1, 0.0) and by_campaign[(None, 0)][:2] == (4, 1)
