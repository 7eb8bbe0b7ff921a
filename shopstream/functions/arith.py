"""Exact integer arithmetic on columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(a: Column, b: Column) -> Column:
    """``floor(a / b)`` computed in integers (no floating-point rounding); null when b is 0."""
    q = F.call_function("div", a, b)
    adjust = (F.pmod(a, b) != 0) & ((a < 0) != (b < 0))
    return F.when(b != 0, F.when(adjust, q - 1).otherwise(q))


def exact_sum(col: str | Column) -> Column:
    """Aggregate sum in 38-digit decimals, so sums of epoch milliseconds never overflow."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast("decimal(38,0)"))
