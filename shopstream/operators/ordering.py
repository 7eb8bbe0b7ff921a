"""Positions and neighbours inside a key's order, without gathering a whole key in one task.

A window partitioned by the key alone sends all of a busy key's rows to one task.  Here the
order is cut into buckets that follow it (for example the hour of the event time): rows
are numbered inside (key, bucket), and each bucket is offset by the row count of the key's
earlier buckets - a running sum over one row per (key, bucket), bounded by the calendar,
not by the data.  Neighbours are then fetched by an equi-join on (key, position), which
spreads a busy key evenly over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

POS = "_pos"


def null_safe_match(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = None
    for c in cols:
        t = left[c].eqNullSafe(right[c])
        cond = t if cond is None else cond & t
    return cond


def with_positions(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], bucket: Column) -> DataFrame:
    """Add ``_pos``: the 1-based position of each row in its key's order.

    ``bucket`` must never decrease along ``order`` (e.g. the hour of the first order column).
    """
    keys = list(keys)
    d = df.withColumn("_b", bucket)
    local = d.withColumn("_i", F.row_number().over(Window.partitionBy(*keys, "_b").orderBy(*order)))
    counts = d.groupBy(*keys, "_b").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    l_, o = local.alias("l"), offsets.alias("o")
    joined = l_.join(o, null_safe_match(l_, o, [*keys, "_b"]))
    return joined.select("l.*", (F.col("o._off") + F.col("l._i")).alias(POS)).drop("_b", "_i")


def with_neighbours(df_pos: DataFrame, keys: Sequence[str], cols: Sequence[str], shifts: Sequence[int]) -> DataFrame:
    """Add ``<col>__<shift>`` for each shift: the value of ``col`` in the row ``shift``
    positions later in the key's order (negative = earlier); null past either end."""
    keys = list(keys)
    copies = F.explode(
        F.array(*[F.struct(F.lit(s).alias("_s"), (F.col(POS) - s).alias("_target")) for s in shifts])
    )
    sent = df_pos.select(*keys, *cols, copies.alias("_c")).select(*keys, *cols, "_c._s", "_c._target")
    gathered = sent.groupBy(*keys, F.col("_target").alias(POS)).agg(
        *[F.max(F.when(F.col("_s") == s, F.struct(F.col(c).alias("v")))).alias(f"{c}__{s}") for c in cols for s in shifts]
    )
    g = gathered.alias("g")
    base = df_pos.alias("b")
    joined = base.join(g, null_safe_match(base, g, [*keys, POS]), "left")
    return joined.select("b.*", *[F.col(f"g.`{c}__{s}`")["v"].alias(f"{c}__{s}") for c in cols for s in shifts])
