"""Bucketed per-key ordering gives the same rows as plain windows, also for one hot key
whose rows span many buckets, with ties and repeated rows."""

import random

import pytest
from pyspark.sql import functions as F

from shopstream.operators import sequences


@pytest.fixture(scope="module")
def hits(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        user = "hot" if i % 3 else rnd.choice(["a", "b", "c", None])
        ts = rnd.randrange(0, 40) * 900_000 + rnd.choice([0, 0, 1, 500])
        url = rnd.choice(["/index", "/item?sku=1", "/find?q=x", "/cart"])
        rows.append((user, url, ts, rnd.random() < 0.4))
    rows += rows[:50]  # repeated rows
    return spark.createDataFrame(rows, "user_name string, url string, ts_ms bigint, fail boolean")


def bucket():
    return F.floor(F.col("ts_ms") / 3_600_000)
ORDER = ["ts_ms", "url"]


def same(a, b):
    ra = sorted(map(tuple, a.collect()), key=repr)
    rb = sorted(map(tuple, b.collect()), key=repr)
    assert ra == rb and ra


def test_running_count(hits):
    same(sequences.running_count(hits, "user_name", ORDER), sequences.running_count(hits, "user_name", ORDER, bucket=bucket()))


def test_next_and_paths(hits):
    same(
        sequences.with_next(hits, "user_name", ORDER, "url", "nxt"),
        sequences.with_next(hits, "user_name", ORDER, "url", "nxt", bucket()),
    )
    same(
        sequences.sliding_sequences(hits, "user_name", ORDER, "url", 3, "p"),
        sequences.sliding_sequences(hits, "user_name", ORDER, "url", 3, "p", bucket()),
    )


def test_moving_average_and_count_window(hits):
    same(
        sequences.moving_average(hits, "user_name", ORDER, "ts_ms", 3, "avg"),
        sequences.moving_average(hits, "user_name", ORDER, "ts_ms", 3, "avg", bucket()),
    )
    same(
        sequences.count_window(hits, "user_name", ORDER, "ts_ms", 5, 5),
        sequences.count_window(hits, "user_name", ORDER, "ts_ms", 5, 5, bucket()),
    )


def test_consecutive_matches(hits):
    order = ["ts_ms", "url", "fail"]
    same(
        sequences.consecutive_matches(hits, "user_name", order, F.col("fail"), "ts_ms", 3),
        sequences.consecutive_matches(hits, "user_name", order, F.col("fail"), "ts_ms", 3, bucket()),
    )


def test_login_streak_example(spark):
    # kim's success at 25 ends the first streak after two failures; raf never fails three times
    rows = [("kim", "fail", t) for t in (60, 10, 40, 20, 30, 50)] + [("kim", "success", 25), ("raf", "fail", 5), ("raf", "fail", 6)]
    df = spark.createDataFrame(rows, "user_name string, event_type string, ts_ms bigint")
    got = sequences.consecutive_matches(df, "user_name", ["ts_ms"], F.col("event_type") == "fail", "ts_ms", 3, bucket())
    assert sorted(tuple(r) for r in got.collect()) == [("kim", 30, 40, 50), ("kim", 40, 50, 60)]


def test_order_timeout_example(spark):
    # a1 is paid a millisecond before the limit and a2 on it; a3 was never created and a4 never paid
    rows = [("v", "a1", "create", 5000), ("v", "a1", "pay", 904_999), ("v", "a2", "create", 5000), ("v", "a2", "pay", 905_000),
            ("v", "a3", "pay", 77), ("v", "a4", "create", 100)]
    df = spark.createDataFrame(rows, "user_name string, order_id string, event_type string, ts_ms bigint")
    got = sequences.followed_within(df, ["user_name", "order_id"], "event_type", "ts_ms", "create", "pay", 900_000)
    assert sorted((r.order_id, r.result, r.pay_ts) for r in got.collect()) == [
        ("a1", "paid", 904_999), ("a2", "timed_out", None), ("a4", "timed_out", None)]


def brute_periods(rows, period):
    out = []
    by_user = {}
    for u, t in rows:
        by_user.setdefault(u, []).append(t)
    for u, ts in by_user.items():
        ts.sort()
        i = 0
        while i < len(ts):
            start, j = ts[i], i
            while j < len(ts) and ts[j] <= start + period:
                j += 1
            out.append((u, start, j - i))
            i = j
    return sorted(out)


@pytest.mark.parametrize("bucket_ms", [None, 3_600_000])
@pytest.mark.parametrize("period", [10_000_000, 600, 5_000_000])
def test_periodic_count_matches_brute_force(spark, hits, bucket_ms, period):
    rows = [(r.user_name, r.ts_ms) for r in hits.where(F.col("user_name").isNotNull()).collect()]
    got = sequences.periodic_count(hits.repartition(5), "user_name", "ts_ms", period, bucket_ms)
    got = sorted((r.user_name, round(r.period_start.timestamp() * 1000), r.hit_count) for r in got.collect())
    assert got == brute_periods(rows, period)
