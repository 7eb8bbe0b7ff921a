"""Event-time and arrival-time windows over click streams.

Every operator takes a batch or a streaming DataFrame with an epoch-millisecond time column.
Windows are epoch-aligned and half-open, ``[start, end)``; bounds come out as UTC timestamps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.arith import exact_sum, floor_div
from shopstream.functions.times import floor_to, from_epoch_ms


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def _window(ts_ms: str, size: str, slide: str | None) -> Column:
    t = from_epoch_ms(ts_ms)
    return F.window(t, size, slide) if slide else F.window(t, size)


def window_count(
    df: DataFrame,
    keys: str | Sequence[str],
    size: str,
    slide: str | None = None,
    ts_ms: str = "ts_ms",
    count_name: str = "count",
) -> DataFrame:
    """Rows per key in tumbling (``slide`` None) or hopping windows."""
    return (
        df.groupBy(_window(ts_ms, size, slide).alias("w"), *_keys(keys))
        .agg(F.count("*").alias(count_name))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *_keys(keys), count_name)
    )


def cumulating_count(
    df: DataFrame,
    keys: str | Sequence[str],
    step_ms: int = 5000,
    max_ms: int = 10000,
    ts_ms: str = "ts_ms",
    count_name: str = "count",
) -> DataFrame:
    """Windows that share a start ``S`` (a multiple of ``max_ms``) and grow by ``step_ms``.

    A row at ``t`` belongs to every window ``[S, e)`` with ``t < e``; each row is expanded to
    those ends only, so no window is ever materialised empty.
    """
    t = F.col(ts_ms)
    start = floor_to(t, max_ms)
    ends = F.filter(F.sequence(start + step_ms, start + max_ms, F.lit(step_ms).cast("bigint")), lambda e: e > t)
    return (
        df.select(start.alias("_s"), F.explode(ends).alias("_e"), *_keys(keys))
        .groupBy("_s", "_e", *_keys(keys))
        .agg(F.count("*").alias(count_name))
        .select(
            from_epoch_ms("_s").alias("window_start"),
            from_epoch_ms("_e").alias("window_end"),
            *_keys(keys),
            count_name,
        )
    )


def gap_sessions(
    df: DataFrame, keys: str | Sequence[str], gap_ms: int = 2000, ts_ms: str = "ts_ms", count_name: str = "hit_count"
) -> DataFrame:
    """Sessions per key split by inactivity: a row ``gap_ms`` or more after the key's previous
    row opens a new session, which ends ``gap_ms`` after its last row."""
    # Spark joins rows exactly one gap apart, so its gap is a millisecond shorter
    session = F.session_window(from_epoch_ms(ts_ms), f"{gap_ms - 1} milliseconds")
    return (
        df.groupBy(*_keys(keys), session.alias("s"))
        .agg(F.count("*").alias(count_name))
        .select(
            *_keys(keys),
            F.col("s.start").alias("session_start"),
            (F.col("s.end") + F.expr("INTERVAL 1 MILLISECOND")).alias("session_end"),
            count_name,
        )
    )


def window_mean(df: DataFrame, keys: str | Sequence[str], size: str = "10 seconds", value: str = "ts_ms", ts_ms: str = "ts_ms") -> DataFrame:
    """Rows and integer (floored) mean of ``value`` per key and tumbling window."""
    return (
        df.groupBy(_window(ts_ms, size, None).alias("w"), *_keys(keys))
        .agg(F.count("*").alias("hit_count"), exact_sum(value).alias("_sum"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            *_keys(keys),
            "hit_count",
            floor_div(F.col("_sum"), F.col("hit_count")).alias("mean_ts"),
        )
    )


def window_distinct(
    df: DataFrame, user: str = "user_name", size: str = "10 seconds", slide: str | None = None, ts_ms: str = "ts_ms"
) -> DataFrame:
    """Views and exact distinct users per window, and views per distinct user.

    Counted in two steps (window and user, then window) so that no window's user set is
    ever collected into one row.
    """
    per_user = df.groupBy(_window(ts_ms, size, slide).alias("w"), user).agg(F.count("*").alias("_n"))
    return per_user.groupBy("w").agg(F.sum("_n").alias("views"), F.count("*").alias("distinct_users")).select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "views",
        "distinct_users",
        (F.col("views") / F.col("distinct_users")).alias("pv_per_uv"),
    )


def rank_within(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int, rank_name: str = "rank"
) -> DataFrame:
    """First ``n`` rows per group in a total order, numbered 1..n.

    With a literal ``n`` Spark keeps only ``n`` rows per group in each task before the
    shuffle (a partial group limit), so a large group never moves whole.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= n)


def window_top_n(
    df: DataFrame,
    item: str,
    size: str = "10 seconds",
    slide: str | None = None,
    n: int = 2,
    ts_ms: str = "ts_ms",
    count_name: str = "count",
) -> DataFrame:
    """The ``n`` items with most rows per window; ties by item ascending."""
    counts = window_count(df, item, size, slide, ts_ms, count_name)
    ranked = rank_within(counts, ["window_start"], [F.col(count_name).desc(), F.col(item).asc()], n)
    return ranked.select("window_start", "window_end", F.col("rank").cast("int").alias("rank"), item, count_name)


def leaderboard(df: DataFrame, key: str, n: int = 2, count_name: str = "hit_count") -> DataFrame:
    """Keys with most rows over everything seen, ranked 1..n, ties by key ascending."""
    counts = df.groupBy(key).agg(F.count("*").alias(count_name))
    top = counts.orderBy(F.col(count_name).desc(), F.col(key).asc()).limit(n)
    w = Window.orderBy(F.col(count_name).desc(), F.col(key).asc())
    # The window runs over the n rows left after the limit.
    return top.select(F.row_number().over(w).cast("int").alias("rank"), key, count_name)


def arrival_watermarks(
    df: DataFrame, ts_ms: str = "ts_ms", arrival_ms: str = "recv_ms", delay_ms: int = 2000, bucket_ms: int = 10000
) -> DataFrame:
    """Add ``watermark_ms``: before each row arrives, the largest event time among rows that
    arrived strictly earlier, minus ``delay_ms`` (null for the first arrivals).

    A running maximum over all rows would put everything in one task.  Instead arrivals
    are cut into ``bucket_ms`` slices: a row's watermark combines the maximum over all earlier
    slices (a running maximum over one row per slice) with the running maximum inside its
    own slice (a window partitioned by slice).
    """
    b = F.col(arrival_ms) - F.pmod(F.col(arrival_ms), F.lit(bucket_ms))
    rows = df.withColumn("_slice", b)
    per_slice = rows.groupBy("_slice").agg(F.max(ts_ms).alias("_slice_max"))
    # One row per arrival slice: bounded by the time span, not by the data volume.
    before = per_slice.select(
        "_slice",
        F.max("_slice_max").over(Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)).alias("_prior"),
    )
    within = Window.partitionBy("_slice").orderBy(arrival_ms).rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_inside", F.max(ts_ms).over(within)).join(before, "_slice")
    high = F.greatest(F.col("_prior"), F.col("_inside"))
    return rows.withColumn("watermark_ms", high - delay_ms).drop("_slice", "_prior", "_inside")


def classify_late(
    df: DataFrame,
    size_ms: int = 10000,
    lateness_ms: int = 60000,
    ts_ms: str = "ts_ms",
    delay_ms: int = 2000,
    arrival_ms: str = "recv_ms",
    bucket_ms: int = 10000,
) -> DataFrame:
    """Tag each row with its window and ``status``: ``on_time``, ``late`` (its window had
    closed, but within the allowed lateness, so it corrects the count) or ``diverted``."""
    start = floor_to(ts_ms, size_ms)
    wm = arrival_watermarks(df, ts_ms, arrival_ms, delay_ms, bucket_ms)
    end = start + size_ms
    status = (
        F.when(F.col("watermark_ms").isNull(), "on_time")
        .when(end + lateness_ms <= F.col("watermark_ms"), "diverted")
        .when(end <= F.col("watermark_ms"), "late")
        .otherwise("on_time")
    )
    return wm.withColumn("_window_start_ms", start).withColumn("status", status)


def late_window_counts(df: DataFrame, key: str = "url", size_ms: int = 10000, lateness_ms: int = 60000, **kw) -> DataFrame:
    """Final counts per window and key over the rows that were not diverted."""
    tagged = classify_late(df, size_ms, lateness_ms, **kw).where(F.col("status") != "diverted")
    return (
        tagged.groupBy("_window_start_ms", key)
        .agg(F.count("*").alias("view_count"))
        .select(
            from_epoch_ms("_window_start_ms").alias("window_start"),
            from_epoch_ms(F.col("_window_start_ms") + size_ms).alias("window_end"),
            key,
            "view_count",
        )
    )


def late_rows(df: DataFrame, size_ms: int = 10000, lateness_ms: int = 60000, **kw) -> DataFrame:
    """Rows too late for their window, with the window and the watermark they met."""
    tagged = classify_late(df, size_ms, lateness_ms, **kw).where(F.col("status") == "diverted")
    return tagged.withColumn("window_start", from_epoch_ms("_window_start_ms")).drop("_window_start_ms", "status")


def with_event_time(df: DataFrame, ts_ms: str = "ts_ms", delay: str = "0 seconds", out: str = "event_time") -> DataFrame:
    """Event time from epoch milliseconds, with a watermark of the latest time seen minus
    ``delay`` (use 0 for ordered input)."""
    return df.withColumn(out, from_epoch_ms(ts_ms)).withWatermark(out, delay)
