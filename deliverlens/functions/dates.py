"""Calendar helpers for naive timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day(ts: Column | str) -> Column:
    """Calendar date of a naive timestamp (no time zone is applied)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(c)


def hour_start(ts: Column | str) -> Column:
    """Start of the clock hour of a naive timestamp, whatever the session's time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(c).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.hour(c))


def iso_weekday(d: Column | str) -> Column:
    """ISO weekday number, Monday = 1 ... Sunday = 7, as int."""
    c = F.col(d) if isinstance(d, str) else d
    return (F.weekday(c) + 1).cast("int")


def weekday_name(d: Column | str) -> Column:
    """English weekday name (``Monday``), not blank-padded."""
    c = F.col(d) if isinstance(d, str) else d
    return F.date_format(c, "EEEE")


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in minutes with fractions, exact to the microsecond, as double."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return (micros_between(s, e) / F.lit(60_000_000.0)).cast("double")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` of naive timestamps in whole microseconds (bigint).

    Subtraction ignores the session's time zone; ``timestamp_diff`` doesn't.
    """
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return ((e - s).cast("interval second").cast("decimal(20,6)") * 1_000_000).cast("bigint")
