"""Positions and running totals over orders of any length, without one task seeing them all."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLICES = 4096


def running_total(
    df: DataFrame,
    groups: list[str],
    key: str,
    ties: list[str],
    amount: str | None = None,
    slices: int = SLICES,
) -> DataFrame:
    """Add ``before`` (sum of ``amount`` over the group's earlier rows) and ``total``.

    Rows are ordered by ``key``, a number spread evenly over [0, 1), then by ``ties``.  The key
    range is cut into ``slices``: one small table holds each slice's sum, and rows are sorted
    only within their slice, so a group with most of the rows still spreads over all tasks.
    Without ``amount`` each row counts one, which makes ``before`` its position from 0.
    Group columns must not be null.
    """
    amount_of = F.col(amount).cast("long") if amount else F.lit(1).cast("long")
    sliced = df.withColumn("slice", F.least((F.col(key) * slices).cast("int"), F.lit(slices - 1)))
    by_group = Window.partitionBy(*(groups or [F.lit(0)]))
    sums = (
        sliced.groupBy(*groups, "slice")
        .agg(F.sum(amount_of).alias("slice_sum"))
        .withColumn("total", F.sum("slice_sum").over(by_group))
        .withColumn("start", F.sum("slice_sum").over(by_group.orderBy("slice")) - F.col("slice_sum"))
        .drop("slice_sum")
    )
    within = Window.partitionBy(*groups, "slice").orderBy(key, *ties).rowsBetween(Window.unboundedPreceding, 0)
    return (
        sliced.join(sums, [*groups, "slice"])
        .withColumn("before", F.col("start") + F.sum(amount_of).over(within) - amount_of)
        .drop("slice", "start")
    )
