"""Time-series helpers over report rows.

These windows have no partition key when the rows are one per date, so
Spark evaluates them in a single task; callers apply them only after the
data has been reduced to one row per date (a few thousand rows even for
decades of history).  With ``partition_by`` the frame is evaluated per
segment, e.g. per campaign.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deliverlens.functions.numeric import percent


def _window(order_by: Sequence[str], partition_by: Sequence[str] = ()):
    w = Window.partitionBy(*partition_by) if partition_by else Window
    return w.orderBy(*order_by)


def running_total(
    df: DataFrame,
    cols: dict[str, str],
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add cumulative sums: ``cols`` maps output name to input column.

    The frame is rows from the first up to the current one, so equal
    order keys never share a total.
    """
    w = _window(order_by, partition_by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for out, src in cols.items():
        df = df.withColumn(out, F.sum(src).over(w))
    return df


def previous(col: str, order_by: Sequence[str], partition_by: Sequence[str] = ()) -> Column:
    """Value of ``col`` on the previous row in ``order_by`` order."""
    return F.lag(col, 1).over(_window(order_by, partition_by))


def period_change(
    df: DataFrame,
    cols: dict[str, str],
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
    scale: int = 2,
) -> DataFrame:
    """Add percent change from the previous row: ``(x - prev) * 100 / prev``.

    NULL on the first row, for NULL operands or a zero previous value.
    """
    for out, src in cols.items():
        prev = previous(src, order_by, partition_by)
        df = df.withColumn(out, percent(F.col(src) - prev, prev, scale))
    return df


def with_grand_total(df: DataFrame, value: str, out: str) -> DataFrame:
    """Add column ``out``: the sum of ``value`` over all rows of ``df``.

    The total is a one-row aggregate broadcast and joined on a constant
    key, so no window moves the rows into one task.
    """
    total = df.agg(F.sum(value).alias(out)).withColumn("_one", F.lit(1))
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one").drop("_one")


def collapse_long_tail(
    df: DataFrame,
    key: str,
    value: str,
    min_share: float,
    other_label: str,
    share_col: str = "share",
    always_other: Column | None = None,
) -> DataFrame:
    """Share of the grand total per group, merging small groups into one.

    ``share = value * 100 / total`` rounded to 2 places.  A group keeps
    its row when its rounded share is at least ``min_share``; the others
    (and rows where ``always_other`` is true) merge into ``other_label``
    with the summed value and the sum of their rounded shares.  The
    grand total comes from ``with_grand_total``.
    """
    shared = with_grand_total(df, value, "_total").withColumn(share_col, percent(F.col(value), F.col("_total")))
    small = F.coalesce(F.col(share_col) < F.lit(min_share).cast("decimal(38,2)"), F.lit(True))
    if always_other is not None:
        small = small | always_other
    labelled = shared.withColumn("_small", small).withColumn(
        key, F.when(F.col("_small"), F.lit(other_label)).otherwise(F.col(key))
    )
    return labelled.groupBy(key, "_small").agg(
        F.sum(value).cast("decimal(38,2)").alias(value),
        F.sum(share_col).cast("decimal(38,2)").alias(share_col),
    ).drop("_small")
