"""Exact decimal ratios: half away from zero, NULL for zero or missing divisors."""

from decimal import Decimal

from pyspark.sql import functions as F

from deliverlens.functions.numeric import percent, ratio
from deliverlens.plans.operations import mean_minutes


def test_ratio_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame(
        [(1, 200), (-1, 200), (23, 160), (2, 3), (5, 0), (None, 4), (7, None)], "n long, d long"
    )
    got = [tuple(r) for r in df.select(ratio("n", "d", 2), percent("n", "d", 2)).collect()]
    assert got == [
        (Decimal("0.01"), Decimal("0.50")),
        (Decimal("-0.01"), Decimal("-0.50")),
        (Decimal("0.14"), Decimal("14.38")),
        (Decimal("0.67"), Decimal("66.67")),
        (None, None),
        (None, None),
        (None, None),
    ]


def test_ratio_of_money_keeps_exact_cents(spark):
    df = spark.createDataFrame([(Decimal("393.03"), 2), (Decimal("262.05"), 2)], "m decimal(18,2), n long")
    got = [r[0] for r in df.select(ratio("m", "n")).collect()]
    assert got == [Decimal("196.52"), Decimal("131.03")]


def test_vat_factor_is_exact_for_large_prices(spark):
    df = spark.createDataFrame([(Decimal("5000.00"),), (Decimal("9999.99"),)], "p decimal(18,2)")
    got = [r[0] for r in df.select(ratio(F.col("p") * 20, F.lit(120))).collect()]
    assert got == [Decimal("833.33"), Decimal("1666.67")]


def test_ratio_of_operands_beyond_18_digits(spark):
    df = spark.createDataFrame([(Decimal(18 * 10**24 + 3 * 10**7), Decimal(6 * 10**7))], "n decimal(38,0), d decimal(38,0)")
    got = df.select(ratio("n", "d", 0), ratio(-F.col("n"), F.col("d"), 0), percent("d", "n")).first()
    assert tuple(got) == (Decimal(3 * 10**17 + 1), Decimal(-3 * 10**17 - 1), Decimal("0.00"))


def test_mean_minutes_of_long_sums(spark):
    """The sum of the durations is 1.8 * 10**19 microseconds."""
    df = spark.range(3).select(F.lit(6 * 10**18).alias("micros"))
    assert df.agg(mean_minutes("micros", 2)).first()[0] == Decimal(10**11)
