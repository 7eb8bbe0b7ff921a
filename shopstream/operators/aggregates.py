"""Keyed and whole-table aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions.arith import exact_sum, floor_div


def _cols(names: str | Sequence[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def group_sum_count(df: DataFrame, keys, col: str) -> DataFrame:
    """Keyed sum and count of a column."""
    return df.groupBy(*_cols(keys)).agg(F.sum(col).alias("sum"), F.count(col).alias("count"))


def group_mean(df: DataFrame, keys, col: str, out: str = "mean") -> DataFrame:
    """Rows per key and the floored mean of the non-null values (null when none)."""
    return df.groupBy(*_cols(keys)).agg(
        F.count("*").alias("rows"),
        floor_div(exact_sum(col), F.count(col)).cast("bigint").alias(out),
    )


def weighted_mean(df: DataFrame, keys, value: str, weight: str, out: str = "weighted_mean") -> DataFrame:
    """Floored ``sum(value * weight) / sum(weight)`` per key; null when the weights sum to 0."""
    num = F.sum(F.col(value).cast("decimal(38,0)") * F.col(weight).cast("decimal(38,0)"))
    den = F.sum(F.col(weight).cast("decimal(38,0)"))
    return df.groupBy(*_cols(keys)).agg(floor_div(num, den).cast("bigint").alias(out))


def concat_distinct(df: DataFrame, keys, col: str, out: str, sep: str = ",") -> DataFrame:
    """Distinct non-null values per key, sorted by code point and joined."""
    return df.groupBy(*_cols(keys)).agg(F.array_join(F.array_sort(F.collect_set(col)), sep).alias(out))


def latest_by_key(df: DataFrame, keys, order: Sequence[str], whole_row: bool = True) -> DataFrame:
    """The last row of each key in ``order``.

    ``whole_row`` keeps every column of that row.  Otherwise the key's first row (in
    ``order``) is kept and only its order columns are replaced by their maxima, the
    behaviour of a running ``max`` over a stream.
    """
    keys = _cols(keys)
    rest = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[F.col(c) for c in order])
    if whole_row:
        picked = F.max_by(F.struct(*[F.col(c) for c in rest]), ordering)
        return df.groupBy(*keys).agg(picked.alias("_r")).select(*keys, "_r.*")
    first = F.min_by(F.struct(*[F.col(c) for c in rest if c not in order]), ordering)
    return df.groupBy(*keys).agg(first.alias("_r"), *[F.max(c).alias(c) for c in order]).select(*keys, "_r.*", *order)


def keyed_profile(df: DataFrame, key: str, ts: str = "ts_ms", item: str = "url", arrival: str = "recv_ms") -> DataFrame:
    """Per key: rows, last row in (time, item) order, full item history in that order, the
    item of the first row to arrive, and the latest time."""
    ordered = F.struct(F.col(ts).alias("t"), F.col(item).alias("i"))
    return df.groupBy(key).agg(
        F.count("*").alias("hit_count"),
        F.max(ordered).alias("_last"),
        F.array_sort(F.collect_list(ordered)).alias("_hist"),
        F.min_by(F.col(item), F.struct(arrival, ts, item)).alias("first_url"),
        F.max(ts).alias("latest_ts"),
    ).select(
        key,
        "hit_count",
        F.col("_last.i").alias("last_url"),
        F.col("_last.t").alias("last_ts"),
        F.transform("_hist", lambda x: x["i"]).alias("urls"),
        "first_url",
        "latest_ts",
    )


def collect_matching(df: DataFrame, col: str, predicate: Column, out: str = "values") -> DataFrame:
    """The values that pass a test, sorted, as one list."""
    return df.agg(F.array_sort(F.collect_list(F.when(predicate, F.col(col)))).alias(out))


def word_count(df: DataFrame, col: str, sep: str = " ") -> DataFrame:
    """Words per text split on one separator character, empty pieces dropped; case kept."""
    import re

    words = F.explode(F.split(F.col(col), re.escape(sep))).alias("word")
    return df.select(words).where(F.col("word") != "").groupBy("word").agg(F.count("*").alias("occurrences"))


def group_collect(df: DataFrame, key: str | Column, col: str, out: str = "values") -> DataFrame:
    """All values per key (or computed key), sorted, repeats kept."""
    return df.groupBy(key).agg(F.array_sort(F.collect_list(col)).alias(out))


def group_fold(df: DataFrame, keys, col: str, zero, buckets: int = 1, out: str = "folded") -> DataFrame:
    """A two-level keyed sum with a seed: each of ``buckets`` explicit buckets per key adds
    ``zero`` once, then the buckets are summed (the seed counts per bucket, not per task)."""
    b = F.pmod(F.hash(*[F.col(c) for c in df.columns]), F.lit(buckets))
    inner = df.groupBy(*_cols(keys), b.alias("_bucket")).agg((F.sum(col) + F.lit(zero)).alias("_part"))
    return inner.groupBy(*_cols(keys)).agg(F.sum("_part").alias(out))


def global_aggregate(df: DataFrame, col: str) -> DataFrame:
    """Whole-table count, sum, minimum, maximum and mean of a column, as one row."""
    return df.agg(
        F.count("*").alias("rows"),
        F.sum(col).alias("sum"),
        F.min(col).alias("min"),
        F.max(col).alias("max"),
        F.avg(col).alias("mean"),
    )


def share_of_total(df: DataFrame, keys, places: int = 2, out: str = "share") -> DataFrame:
    """Each group's fraction of all rows, rounded half-up; the total is a scalar subquery."""
    from shopstream.operators.sessions import round_share

    total = df.select(F.count("*")).scalar()
    return df.groupBy(*_cols(keys)).agg(F.count("*").alias("rows")).withColumn(out, round_share(F.col("rows"), total, places))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in a total order (planned as a partial top-k per task)."""
    return df.orderBy(*order).limit(k)
