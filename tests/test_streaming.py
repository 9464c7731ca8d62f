"""Streams fed in several batches, with stops between and within them."""

import pytest
from pyspark.sql import functions as F

from deliverlens import jobs
from deliverlens.sources.sinks import work_dir

LOGS = ("user_actions", "courier_actions", "delivery_orders")


@pytest.fixture(scope="module")
def parts(spark, sf0001):
    """The three growing tables in two halves; late cancellations are in the second."""
    halves = {}
    for name in LOGS:
        time = "creation_time" if name == "delivery_orders" else "time"
        rows = spark.read.parquet(f"{sf0001}/{name}.parquet")
        early = F.col(time) < F.lit("2022-08-31 13:30:00").cast("timestamp_ntz")
        halves[name] = [rows.filter(early), rows.filter(~early)]
    return halves


def rows_of(df):
    return sorted(map(str, df.collect()))


def test_two_results_of_the_same_tables_stay_readable(spark, sf0001):
    first = jobs.streaming_daily_revenue(spark, sf0001)
    second = jobs.streaming_daily_revenue(spark, sf0001)
    assert rows_of(first) == rows_of(second) == rows_of(jobs.daily_revenue(spark, sf0001))


def test_work_dir_changes_with_the_input(spark, tmp_path):
    path = str(tmp_path / "t.parquet")
    spark.range(3).write.parquet(path)
    first = [work_dir(spark, "job", [path], growing) for growing in (False, True)]
    assert first == [work_dir(spark, "job", [path], growing) for growing in (False, True)]
    spark.range(2).write.mode("append").parquet(path)
    assert work_dir(spark, "job", [path]) != first[0]
    assert work_dir(spark, "job", [path], growing=True) == first[1]
