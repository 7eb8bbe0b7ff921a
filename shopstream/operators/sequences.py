"""Per-key sequences in event time: neighbours, running and moving aggregates, count
windows, periods, failure streaks, timeouts and behaviour rules.

Rows of a key are put in a total order given by the caller (time first, then tie-breaks);
identical rows are interchangeable.  Without ``bucket`` the operators use windows
partitioned by the key, which is cheapest when no key is large.  With ``bucket`` (a column
that never decreases along the order, such as the hour of the event time) they number rows
per (key, bucket) and fetch neighbours by joining on (key, position), so that a key holding
a large share of the rows is spread over many tasks (``shopstream.operators.ordering``).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.arith import floor_div
from shopstream.functions.times import from_epoch_ms
from shopstream.operators.ordering import POS, null_safe_match, with_neighbours, with_positions


def _cols(names: str | Sequence[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def key_order(keys: str | Sequence[str], order: Sequence[str | Column]) -> Window:
    return Window.partitionBy(*_cols(keys)).orderBy(*order)


def with_next(df: DataFrame, keys, order, col: str, out: str, bucket: Column | None = None) -> DataFrame:
    """Each row with the following row's ``col`` in its key's order (null for the last)."""
    if bucket is None:
        return df.withColumn(out, F.lead(col).over(key_order(keys, order)))
    near = with_neighbours(with_positions(df, _cols(keys), order, bucket), _cols(keys), [col], [1])
    return near.withColumnRenamed(f"{col}__1", out).drop(POS)


def running_count(df: DataFrame, keys, order, out: str = "running_count", bucket: Column | None = None) -> DataFrame:
    """Each row's position in its key's order, from 1."""
    if bucket is None:
        return df.withColumn(out, F.row_number().over(key_order(keys, order)).cast("bigint"))
    return with_positions(df, _cols(keys), order, bucket).withColumn(out, F.col(POS).cast("bigint")).drop(POS)


def moving_average(
    df: DataFrame, keys, order, value: str, preceding: int = 3, out: str = "avg", bucket: Column | None = None
) -> DataFrame:
    """Floored mean of ``value`` over the row and up to ``preceding`` rows before it."""
    if bucket is None:
        w = key_order(keys, order).rowsBetween(-preceding, 0)
        return df.withColumn(out, floor_div(F.sum(value).over(w), F.count(value).over(w)))
    shifts = list(range(-1, -preceding - 1, -1))
    near = with_neighbours(with_positions(df, _cols(keys), order, bucket), _cols(keys), [value], shifts)
    vals = F.filter(F.array(F.col(value), *[F.col(f"{value}__{s}") for s in shifts]), lambda v: v.isNotNull())
    total = F.aggregate(vals, F.lit(0).cast("decimal(38,0)"), lambda acc, v: acc + v.cast("decimal(38,0)"))
    return near.withColumn(out, floor_div(total, F.size(vals))).drop(POS, *[f"{value}__{s}" for s in shifts])


def sliding_sequences(
    df: DataFrame, keys, order, col: str, n: int = 3, out: str = "path", bucket: Column | None = None
) -> DataFrame:
    """Every run of ``n`` consecutive values of a key, in order, from each row that has
    ``n - 1`` followers."""
    if bucket is None:
        w = key_order(keys, order)
        followers = df.withColumns({f"{col}__{i}": F.lead(col, i).over(w) for i in range(1, n)})
        # A present follower is a row, so test the last one's presence with a row marker.
        followers = followers.withColumn("_present__last", F.lead(F.lit(1), n - 1).over(w) if n > 1 else F.lit(1))
    else:
        marked = with_positions(df, _cols(keys), order, bucket).withColumn("_present", F.lit(1))
        followers = with_neighbours(marked, _cols(keys), [col, "_present"], list(range(1, n))).drop(POS, "_present")
        followers = followers.withColumn("_present__last", F.col(f"_present__{n - 1}") if n > 1 else F.lit(1))
        followers = followers.drop(*[f"_present__{i}" for i in range(1, n)])
    path = F.array(F.col(col), *[F.col(f"{col}__{i}") for i in range(1, n)])
    return (
        followers.where(F.col("_present__last").isNotNull())
        .withColumn(out, path)
        .drop("_present__last", *[f"{col}__{i}" for i in range(1, n)])
    )


def count_window(
    df: DataFrame, keys, order, value: str, size: int = 5, slide: int = 5, bucket: Column | None = None
) -> DataFrame:
    """Fire at every ``slide``-th row of a key: the floored mean of ``value`` over its last
    ``size`` rows.  A short tail does not fire."""
    if bucket is None:
        w = key_order(keys, order)
        fired = df.select(
            *_cols(keys),
            F.row_number().over(w).cast("bigint").alias("position"),
            F.sum(value).over(w.rowsBetween(-(size - 1), 0)).alias("_sum"),
        )
    else:
        pos = with_positions(df.select(*_cols(keys), *[o for o in order if o not in _cols(keys)] + ([value] if value not in order else [])), _cols(keys), order, bucket)
        firing = pos.where((F.col(POS) % slide == 0) & (F.col(POS) >= size))
        # Each firing row gathers the ``size`` rows ending at it by an equi-join on position.
        wanted = firing.select(
            *_cols(keys), F.col(POS).alias("position"), F.explode(F.sequence(F.col(POS) - (size - 1), F.col(POS))).alias(POS)
        )
        values = pos.select(*_cols(keys), POS, value).alias("v")
        wanted = wanted.alias("w")
        fired = (
            wanted.join(values, null_safe_match(wanted, values, [*_cols(keys), POS]))
            .groupBy(*[F.col(f"w.{k}").alias(k) for k in _cols(keys)], F.col("w.position").cast("bigint").alias("position"))
            .agg(F.sum(f"v.{value}").alias("_sum"))
        )
    fired = fired.where((F.col("position") % slide == 0) & (F.col("position") >= size))
    return fired.select(*_cols(keys), "position", floor_div(F.col("_sum"), F.lit(size)).alias("mean_ts"))


def consecutive_matches(
    df: DataFrame, keys, order, is_hit: Column, ts: str, n: int = 3, bucket: Column | None = None
) -> DataFrame:
    """Every row that completes ``n`` hits in a row for its key (any other row breaks the
    run; matches overlap; no time limit), with the times of the ``n`` hits as ``_t0`` (the
    first) to ``_t<n-1>`` (this row)."""
    marked = df.withColumn("_hit", F.coalesce(is_hit, F.lit(False)))
    if bucket is None:
        w = key_order(keys, order)
        prev_hits = [F.lag("_hit", i).over(w) for i in range(1, n)]
        prev_ts = [F.lag(ts, i).over(w) for i in range(n - 1, 0, -1)]
    else:
        shifts = list(range(-1, -n, -1))
        marked = with_neighbours(with_positions(marked, _cols(keys), order, bucket), _cols(keys), ["_hit", ts], shifts)
        prev_hits = [F.col(f"_hit__{-i}") for i in range(1, n)]
        prev_ts = [F.col(f"{ts}__{-i}") for i in range(n - 1, 0, -1)]
    all_hit = F.col("_hit")
    for h in prev_hits:
        all_hit = all_hit & F.coalesce(h, F.lit(False))
    return (
        marked.select(
            *_cols(keys),
            all_hit.alias("_match"),
            *[p.alias(f"_t{i}") for i, p in enumerate(prev_ts)],
            F.col(ts).alias(f"_t{n - 1}"),
        )
        .where("_match")
        .drop("_match")
    )


def followed_within(
    df: DataFrame, keys, kind: str, ts: str, first: str, then: str, limit_ms: int
) -> DataFrame:
    """For each ``first`` row, the first ``then`` row of its key at or after it.

    ``result`` is ``paid`` when that comes less than ``limit_ms`` later, else ``timed_out``
    (also when there is none).  Other kinds are skipped; a lone ``then`` gives nothing.
    Computed as a running minimum in descending time order, with ``then`` rows sorted first
    among equal times so that a row at the same instant counts as "at or after".
    """
    is_then = F.col(kind) == then
    w = (
        Window.partitionBy(*_cols(keys))
        .orderBy(F.col(ts).desc(), is_then.desc())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    nxt = F.min(F.when(is_then, F.col(ts))).over(w)
    scanned = df.where(F.col(kind).isin(first, then)).withColumn("_next", nxt).where(F.col(kind) == first)
    paid = F.col("_next").isNotNull() & ((F.col("_next") - F.col(ts)) < limit_ms)
    return scanned.select(
        *_cols(keys),
        F.col(ts).alias("create_ts"),
        F.when(paid, F.col("_next")).alias("pay_ts"),
        F.when(paid, "paid").otherwise("timed_out").alias("result"),
    )


def rule_in_force(ts: Column, rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The rule whose ``valid_from`` is the latest at or before ``ts``.

    ``rules`` are ``(valid_from, first, second)`` with ``valid_from`` a UTC time text; the
    result is two columns, null before the first rule.
    """
    ordered = sorted(rules, key=lambda r: r[0])
    first = second = None
    for valid_from, a, b in ordered:
        since = ts >= F.to_timestamp(F.lit(valid_from))
        first = F.when(since, F.lit(a)) if first is None else F.when(since, F.lit(a)).otherwise(first)
        second = F.when(since, F.lit(b)) if second is None else F.when(since, F.lit(b)).otherwise(second)
    return first, second


def rule_matches(
    df: DataFrame, keys, order, kind: str, ts: str, rules: Sequence[tuple[str, str, str]], bucket: Column | None = None
) -> DataFrame:
    """Rows whose (previous kind, kind) equals the rule in force at this row's time.

    The rules are a short list given by the caller, so they become one CASE expression
    rather than a join.
    """
    first, second = rule_in_force(F.col(ts), rules)
    if bucket is None:
        w = key_order(keys, order)
        prev_kind, prev_ts, base = F.lag(kind).over(w), F.lag(ts).over(w), df
    else:
        base = with_neighbours(with_positions(df, _cols(keys), order, bucket), _cols(keys), [kind, ts], [-1])
        prev_kind, prev_ts = F.col(f"{kind}__-1"), F.col(f"{ts}__-1")
    paired = base.select(
        *_cols(keys),
        prev_kind.alias("first_kind"),
        F.col(kind).alias("second_kind"),
        prev_ts.alias("first_time"),
        F.col(ts).alias("second_time"),
        first.alias("_r1"),
        second.alias("_r2"),
    )
    return paired.where((F.col("first_kind") == F.col("_r1")) & (F.col("second_kind") == F.col("_r2"))).drop("_r1", "_r2")


def _period_scan(group: list[str], ts: str, period_ms: int):
    """Greedy periods over rows sorted by (group..., ts), carried across Arrow batches.

    The Python loop runs once per emitted period; rows inside a period are skipped with a
    binary search.  The first group column is the key that is output.
    """
    key = group[0]

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry = None  # (group values, start, count)
        for pdf in batches:
            out_k, out_s, out_n = [], [], []
            if len(pdf) == 0:
                continue
            cols = [pdf[g].to_numpy() for g in group]
            times = pdf[ts].to_numpy(dtype=np.int64)
            change = np.zeros(len(pdf) - 1, dtype=bool)
            for c in cols:
                change |= c[1:] != c[:-1]
            bounds = np.concatenate(([0], np.flatnonzero(change) + 1, [len(pdf)]))
            for lo, hi in zip(bounds[:-1], bounds[1:]):
                g, t = tuple(c[lo] for c in cols), times[lo:hi]
                i = 0
                if carry is not None and carry[0] == g:
                    j = int(np.searchsorted(t, carry[1] + period_ms, side="right"))
                    if j == len(t):
                        carry = (g, carry[1], carry[2] + j)
                        continue
                    out_k.append(g[0]), out_s.append(carry[1]), out_n.append(carry[2] + j)
                    carry, i = None, j
                elif carry is not None:
                    out_k.append(carry[0][0]), out_s.append(carry[1]), out_n.append(carry[2])
                    carry = None
                while i < len(t):
                    start = int(t[i])
                    j = int(np.searchsorted(t, start + period_ms, side="right"))
                    if j == len(t):
                        carry = (g, start, j - i)
                        break
                    out_k.append(g[0]), out_s.append(start), out_n.append(j - i)
                    i = j
            if out_k:
                yield pd.DataFrame({key: out_k, "_start": np.array(out_s, dtype=np.int64), "hit_count": np.array(out_n, dtype=np.int64)})
        if carry is not None:
            yield pd.DataFrame({key: [carry[0][0]], "_start": np.array([carry[1]], dtype=np.int64), "hit_count": np.array([carry[2]], dtype=np.int64)})

    return scan


def _gap_segments(rows: DataFrame, key: str, ts: str, period_ms: int, bucket_ms: int) -> DataFrame:
    """Tag each row with ``_seg``, the time of the first row after the key's last gap longer
    than the period.  Such a row always opens a new period, so segments can be scanned
    independently; positions, neighbours and running maxima are all computed per (key,
    bucket), so a busy key is spread over tasks."""
    b = F.floor(F.col(ts) / bucket_ms)
    near = with_neighbours(with_positions(rows, [key], [ts], b), [key], [ts], [-1])
    prev = F.col(f"{ts}__-1")
    flagged = near.withColumn("_b", b).withColumn(
        "_open", F.when(prev.isNull() | (F.col(ts) - prev > period_ms), F.col(ts))
    )
    within = F.max("_open").over(
        Window.partitionBy(key, "_b").orderBy(POS).rowsBetween(Window.unboundedPreceding, 0)
    )
    per_bucket = flagged.groupBy(key, "_b").agg(F.max("_open").alias("_bmax"))
    carry = per_bucket.select(
        key,
        "_b",
        F.max("_bmax").over(Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"),
    )
    tagged = flagged.withColumn("_within", within).join(carry, [key, "_b"])
    return tagged.select(key, ts, F.greatest("_within", "_carry").alias("_seg"))


def periodic_count(
    df: DataFrame, key: str, ts: str = "ts_ms", period_ms: int = 10000, bucket_ms: int | None = None
) -> DataFrame:
    """Per key, the first row opens a period ``[t, t + period]`` (end included); the first row
    after it opens the next.  One row per period with its row count.

    The data is hash-partitioned and sorted within partitions, then scanned in Arrow
    batches; a key's rows are never gathered into one batch.  With ``bucket_ms`` each key
    is first cut at gaps longer than the period (where a new period must start), and the
    pieces are partitioned separately, so a busy key with idle spells spreads over tasks.
    """
    key_type = df.schema[key].dataType.simpleString()
    rows = df.select(key, ts).where(F.col(key).isNotNull())
    group = [key]
    if bucket_ms:
        rows = _gap_segments(rows, key, ts, period_ms, bucket_ms)
        group = [key, "_seg"]
    sorted_rows = rows.repartition(*group).sortWithinPartitions(*group, ts)
    periods = sorted_rows.mapInPandas(_period_scan(group, ts, period_ms), f"{key} {key_type}, _start bigint, hit_count bigint")
    return periods.select(
        key,
        from_epoch_ms("_start").alias("period_start"),
        from_epoch_ms(F.col("_start") + period_ms).alias("period_end"),
        "hit_count",
    )


def with_followups(df: DataFrame, key: str, at_ms: str, after_ms: int) -> DataFrame:
    """Each row as an ``event`` at ``at_ms``, plus one ``followup`` per key and due time
    ``at_ms + after_ms`` (rows of a key sharing a due time share one follow-up)."""
    events = df.select(key, F.lit("event").alias("kind"), F.col(at_ms).alias("at_ms"))
    due = df.select(key, (F.col(at_ms) + after_ms).alias("at_ms")).distinct()
    return events.unionByName(due.select(key, F.lit("followup").alias("kind"), "at_ms"))
