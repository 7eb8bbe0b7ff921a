"""Ordered per-key scans on a stream: failed-login streaks and order pay timeouts.

A streaming group receives its rows unsorted, and a stream has no ``lag``.  Each key keeps
the rows it has not released yet; once the watermark (latest event time minus the allowed
delay) passes a row, no earlier row can still arrive, so rows up to the watermark are
released in event-time order and folded with a small carried state.  An event-time timer
brings the key back when the watermark moves, so results come out even when the key gets
no new rows.  Rows later than the watermark are dropped by Spark, as in every watermarked
stream.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

STATE_SCHEMA = "pending string, carry string"

Step = Callable[[dict, list[tuple], int], tuple[dict, list[tuple], int | None]]


def ordered_scan(
    events: DataFrame,
    keys: list[str],
    ts_ms: str,
    values: list[str],
    sort_values: int,
    out_schema: str,
    step: Step,
    delay: str = "10 seconds",
) -> DataFrame:
    """Run ``step(carry, released_rows, watermark_ms)`` per key over rows released in order.

    ``released_rows`` are tuples ``(ts_ms, *values)`` sorted by ``ts_ms`` and the first
    ``sort_values`` values.  ``step`` returns the new carry, output tuples (in the order of
    ``out_schema`` after the key columns), and an optional event time at which it wants to
    be called again.
    """
    timed = events.withColumn("_event_time", F.timestamp_millis(ts_ms)).withWatermark("_event_time", delay)
    cols = [ts_ms, *values]

    def run(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        if state.exists:
            pending_json, carry_json = state.get
            pending = [tuple(r) for r in json.loads(pending_json)]
            carry = json.loads(carry_json)
        else:
            pending, carry = [], {}
        if not state.hasTimedOut:
            for pdf in batches:
                pending.extend(tuple(r) for r in pdf[cols].itertuples(index=False, name=None))
        wm = state.getCurrentWatermarkMs()
        ready = sorted((r for r in pending if r[0] <= wm), key=lambda r: r[: 1 + sort_values])
        pending = [r for r in pending if r[0] > wm]
        carry, out, wake = step(carry, ready, wm)
        wakes = [min(r[0] for r in pending)] if pending else []
        if wake is not None:
            wakes.append(wake)
        if pending or carry:
            state.update((json.dumps([list(map(_plain, r)) for r in pending]), json.dumps(carry)))
            if wakes:
                state.setTimeoutTimestamp(max(min(wakes), wm + 1))
        else:
            state.remove()
        if out:
            rows = [tuple(key) + tuple(o) for o in out]
            yield pd.DataFrame(rows, columns=[c.strip().split(" ")[0] for c in out_schema.split(",")])

    return timed.groupBy(*keys).applyInPandasWithState(
        run, out_schema, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout
    )


def _plain(v):
    if hasattr(v, "item"):
        return v.item()
    return v


def failure_streaks_stream(logins: DataFrame, n: int = 3, delay: str = "10 seconds") -> DataFrame:
    """Every failure that completes ``n`` failed logins in a row for a user (in event time,
    ties by IP address), with the times of the ``n`` failures."""

    def step(carry: dict, rows: list[tuple], wm: int):
        run = carry.get("run", [])
        out = []
        for ts, _ip, kind in rows:
            if kind == "fail":
                run = (run + [ts])[-n:]
                if len(run) == n:
                    out.append(tuple(run))
            else:
                run = []
        return ({"run": run} if run else {}), out, None

    names = ", ".join(["first_ts bigint", "second_ts bigint", "third_ts bigint"][:n]) if n == 3 else ", ".join(
        f"ts_{i} bigint" for i in range(n)
    )
    return ordered_scan(
        logins.select("user_name", "ts_ms", "ip_address", "event_type"),
        ["user_name"], "ts_ms", ["ip_address", "event_type"], 1,
        f"user_name string, {names}", step, delay,
    )


def pay_timeout_stream(events: DataFrame, limit_ms: int = 900_000, delay: str = "10 seconds") -> DataFrame:
    """Each create of an order as ``paid`` (its first pay at or after it comes less than
    ``limit_ms`` later) or ``timed_out``; a timeout is emitted as soon as the watermark
    passes the create plus the limit."""

    def step(carry: dict, rows: list[tuple], wm: int):
        open_ = carry.get("open", [])
        out = []
        for ts, kind in rows:
            if kind == "create":
                open_.append(ts)
            elif kind == "pay":
                for c in open_:
                    paid = ts - c < limit_ms
                    out.append((c, ts if paid else None, "paid" if paid else "timed_out"))
                open_ = []
        still = []
        for c in open_:
            if c + limit_ms <= wm:
                out.append((c, None, "timed_out"))
            else:
                still.append(c)
        wake = min(c + limit_ms for c in still) if still else None
        return ({"open": still} if still else {}), out, wake

    relevant = events.where(F.col("event_type").isin("create", "pay")).select("user_name", "order_id", "ts_ms", "event_type")
    return ordered_scan(
        relevant, ["user_name", "order_id"], "ts_ms", ["event_type"], 1,
        "user_name string, order_id string, create_ts bigint, pay_ts bigint, result string", step, delay,
    )


def running_count_stream(hits: DataFrame, key: str = "user_name", delay: str = "10 seconds") -> DataFrame:
    """Each click with the user's running click count, in event time (ties by URL)."""

    def step(carry: dict, rows: list[tuple], wm: int):
        n = carry.get("n", 0)
        out = []
        for ts, url in rows:
            n += 1
            out.append((ts, url, n))
        return ({"n": n} if n else {}), out, None

    return ordered_scan(
        hits.select(key, "ts_ms", "url"), [key], "ts_ms", ["url"], 1,
        f"{key} string, ts_ms bigint, url string, running_count bigint", step, delay,
    )


def moving_average_stream(hits: DataFrame, key: str = "user_name", preceding: int = 3, delay: str = "10 seconds") -> DataFrame:
    """Each click with the floored mean time of it and up to ``preceding`` clicks before."""

    def step(carry: dict, rows: list[tuple], wm: int):
        last = carry.get("last", [])
        out = []
        for ts, url in rows:
            window = last + [ts]
            out.append((ts, url, sum(window) // len(window)))
            last = window[-preceding:] if preceding else []
        return ({"last": last} if last else {}), out, None

    return ordered_scan(
        hits.select(key, "ts_ms", "url"), [key], "ts_ms", ["url"], 1,
        f"{key} string, ts_ms bigint, url string, avg_ts bigint", step, delay,
    )


def count_window_stream(hits: DataFrame, key: str = "user_name", size: int = 5, slide: int = 5, delay: str = "10 seconds") -> DataFrame:
    """At every ``slide``-th click of a user, the floored mean time of the last ``size``."""

    def step(carry: dict, rows: list[tuple], wm: int):
        pos, last = carry.get("pos", 0), carry.get("last", [])
        out = []
        for ts, _url in rows:
            pos += 1
            last = (last + [ts])[-size:]
            if pos % slide == 0 and pos >= size:
                out.append((pos, sum(last) // size))
        return ({"pos": pos, "last": last} if pos else {}), out, None

    return ordered_scan(
        hits.select(key, "ts_ms", "url"), [key], "ts_ms", ["url"], 1,
        f"{key} string, position bigint, mean_ts bigint", step, delay,
    )


def periodic_count_stream(hits: DataFrame, key: str = "user_name", period_ms: int = 10_000, delay: str = "10 seconds") -> DataFrame:
    """Per user, a click opens a period ``[t, t + period]``; the period's count is emitted
    as soon as the watermark passes its end (an event-time timer), and the count resets."""

    def step(carry: dict, rows: list[tuple], wm: int):
        start, n = carry.get("start"), carry.get("n", 0)
        out = []
        for (ts,) in rows:
            if start is not None and ts <= start + period_ms:
                n += 1
                continue
            if start is not None:
                out.append((start, start + period_ms, n))
            start, n = ts, 1
        if start is not None and start + period_ms <= wm:
            out.append((start, start + period_ms, n))
            start, n = None, 0
        wake = start + period_ms if start is not None else None
        return ({"start": start, "n": n} if start is not None else {}), out, wake

    periods = ordered_scan(
        hits.select(key, "ts_ms"), [key], "ts_ms", [], 0,
        f"{key} string, start_ms bigint, end_ms bigint, hit_count bigint", step, delay,
    )
    return periods.select(
        key,
        F.timestamp_millis("start_ms").alias("period_start"),
        F.timestamp_millis("end_ms").alias("period_end"),
        "hit_count",
    )


def rule_matches_stream(
    actions: DataFrame, rules: list[tuple[int, str, str]], key: str = "user_id", delay: str = "10 seconds"
) -> DataFrame:
    """Pairs of consecutive actions of a user equal to the behaviour rule in force at the
    second action.  ``actions`` has ``ts_ms``, ``session_id``, ``page_id`` and ``kind``;
    ``rules`` are ``(valid_from_ms, first_kind, second_kind)``."""
    ordered_rules = sorted(rules)

    def rule_at(ts: int):
        current = None
        for valid_from, a, b in ordered_rules:
            if ts >= valid_from:
                current = (a, b)
        return current

    def step(carry: dict, rows: list[tuple], wm: int):
        prev = carry.get("prev")
        out = []
        for ts, _session, _page, kind in rows:
            rule = rule_at(ts)
            if prev is not None and rule is not None and (prev[0], kind) == rule:
                out.append((prev[0], kind, prev[1], ts))
            prev = [kind, ts]
        return ({"prev": prev} if prev else {}), out, None

    return ordered_scan(
        actions.select(key, "ts_ms", "session_id", "page_id", "kind"), [key], "ts_ms", ["session_id", "page_id", "kind"], 3,
        f"{key} bigint, first_kind string, second_kind string, first_ms bigint, second_ms bigint", step, delay,
    ).select(
        key, "first_kind", "second_kind",
        F.timestamp_millis("first_ms").alias("first_time"), F.timestamp_millis("second_ms").alias("second_time"),
    )
