"""Exact decimal ratios.

Every ratio in the reports is rounded half away from zero to a fixed
number of places, and a zero or missing divisor gives NULL.  Doubles
cannot do this reliably (``round(23 / 160 * 100, 2)`` is 14.37 in
floating point, the exact answer is 14.38), and a decimal quotient keeps
too few digits for large operands.  So operands are taken in whole
hundredths, up to 33 digits before the point, and divided as integers.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WHOLE = T.DecimalType(38, 0)


def to_decimal(col: Column | str, scale: int = 2) -> Column:
    """Cast to ``decimal(38, scale)``, the type of every reported amount."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(T.DecimalType(38, scale))


def ratio(num: Column | str, den: Column | str, scale: int = 2) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places.

    NULL when either operand is NULL or ``den`` is zero.
    """
    return _rounded_quotient(num, den, 1, scale)


def percent(num: Column | str, den: Column | str, scale: int = 2) -> Column:
    """``num * 100 / den`` rounded half away from zero, NULL for a zero divisor."""
    return _rounded_quotient(num, den, 100, scale)


def _rounded_quotient(num: Column | str, den: Column | str, factor: int, scale: int) -> Column:
    n, d = (_hundredths(F.col(c) if isinstance(c, str) else c) for c in (num, den))
    d = F.nullif(d, F.lit(0).cast(_WHOLE))
    twice = (F.abs(n) * F.lit(2 * factor * 10**scale)).cast(_WHOLE) + F.abs(d)
    steps = F.call_function("div", twice.cast(_WHOLE), (F.abs(d) * 2).cast(_WHOLE))
    signed = F.when((n < 0) != (d < 0), -steps).otherwise(steps)
    return (signed * F.lit(Decimal(1).scaleb(-scale))).cast(T.DecimalType(38, scale))


def _hundredths(c: Column) -> Column:
    return (c.cast(T.DecimalType(36, 2)) * 100).cast(_WHOLE)


def money_sum(col: Column | str) -> Column:
    """Sum of an amount as ``decimal(38,2)``; NULL when there are no values."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c).cast(T.DecimalType(38, 2))
