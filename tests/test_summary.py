"""The daily summary repeats, for every revenue date, the figures of its source reports."""

import pytest

from compare import rows_of_spark
from deliverlens import jobs

SOURCES = {
    "daily_revenue": ("revenue", "total_revenue"),
    "daily_unit_economics": ("arpu", "arppu", "aov"),
    "daily_profit": ("costs", "tax", "gross_profit"),
    "cumulative_audience": ("new_users", "total_users"),
}


def by_date(df, cols):
    return {r[0]: r[1:] for r in rows_of_spark(df.select("date", *cols))}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_summary_repeats_source_reports(spark, request, folder):
    path = request.getfixturevalue(folder)
    summary = jobs.daily_kpi_summary(spark, path)
    assert [f.dataType.simpleString() for f in summary.schema] == [
        "date", "decimal(38,2)", "decimal(38,2)", "decimal(38,2)", "decimal(38,2)", "decimal(38,2)",
        "decimal(38,2)", "decimal(38,2)", "decimal(38,2)", "bigint", "bigint", "int",
    ]
    rows = rows_of_spark(summary)
    dates = [r[0] for r in rows]
    assert dates == sorted(dates)
    assert dates == sorted(by_date(jobs.daily_revenue(spark, path), ()))
    got = {r[0]: dict(zip(summary.columns[1:], r[1:])) for r in rows}
    for report, cols in SOURCES.items():
        source = by_date(getattr(jobs, report)(spark, path), cols)
        for d, values in got.items():
            assert tuple(values[c] for c in cols) == source.get(d, (None,) * len(cols)), (report, d)
    minutes = by_date(jobs.delivery_time(spark, path).withColumnRenamed("minutes_to_deliver", "m"), ("m",))
    for d, values in got.items():
        assert values["delivery_minutes"] == minutes.get(d, (None,))[0], d
