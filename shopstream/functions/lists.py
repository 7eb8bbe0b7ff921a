"""Comma-packed id lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_id_list(col: str | Column) -> Column:
    """``",4,15,,4,"`` -> ``[4, 15, 4]``: blank pieces dropped, order and repeats kept.

    Null, empty and all-blank lists give null.
    """
    c = F.col(col) if isinstance(col, str) else col
    pieces = F.filter(F.split(c, ","), lambda p: F.trim(p) != "")
    ids = F.transform(pieces, lambda p: F.trim(p).try_cast("bigint"))
    return F.when(F.size(ids) > 0, ids)


def join_sorted_distinct(col: str | Column, sep: str = ",") -> Column:
    """Aggregate: the distinct non-null values sorted and joined, e.g. ``a,b,c``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.array_join(F.array_sort(F.collect_set(c)), sep)
