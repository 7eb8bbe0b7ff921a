"""Ordered pattern scans on a stream give the batch results once the watermark passes."""

import os
import tempfile

import pyarrow as pa
import pytest
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from shopstream.operators import sequences
from shopstream.streaming.patterns import failure_streaks_stream, pay_timeout_stream
from shopstream.streaming.runner import run_available


def time_sliced_files(src, parts, sentinel):
    """Split a table into files by event time, rows shuffled inside each file, plus a last
    file with a far-future row (made up for the test) that moves the watermark past all."""
    table = pq.read_table(src).sort_by("ts_ms")
    folder = tempfile.mkdtemp(prefix="pattern-src-")
    step = -(-table.num_rows // parts)
    for i in range(parts):
        part = table.slice(i * step, step)
        part = part.take(list(reversed(range(part.num_rows))))
        pq.write_table(part, os.path.join(folder, f"part-{i:03d}.parquet"))
    pq.write_table(pa.Table.from_pylist([sentinel], schema=table.schema), os.path.join(folder, f"part-{parts:03d}.parquet"))
    return folder, table.schema


def collect_stream(spark, stream):
    out = tempfile.mkdtemp(prefix="pattern-out-")
    run_available(stream, f"{out}/_checkpoint", sink={"format": "parquet", "path": f"{out}/rows"})
    return spark.read.parquet(f"{out}/rows")


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_failure_streaks_stream_equals_batch(spark, sf_mid):
    src = f"{sf_mid}/login_events.parquet"
    sentinel = {"user_name": "~end", "ip_address": "0.0.0.0", "event_type": "success", "ts_ms": 4_000_000_000_000}
    folder, schema = time_sliced_files(src, 4, sentinel)
    stream = spark.readStream.schema(spark.read.parquet(src).schema).option("maxFilesPerTrigger", 1).parquet(folder)
    got = collect_stream(spark, failure_streaks_stream(stream, 3, "10 seconds"))
    logins = spark.read.parquet(src)
    want = sequences.consecutive_matches(logins, "user_name", ["ts_ms", "ip_address"], F.col("event_type") == "fail", "ts_ms", 3)
    assert rows(got) == rows(want) and rows(got)


def test_pay_timeout_stream_equals_batch(spark, sf_mid):
    src = f"{sf_mid}/order_events.parquet"
    sentinel = {"user_name": "~end", "order_id": "~end", "event_type": "modify", "ts_ms": 4_000_000_000_000}
    folder, schema = time_sliced_files(src, 4, sentinel)
    stream = spark.readStream.schema(spark.read.parquet(src).schema).option("maxFilesPerTrigger", 1).parquet(folder)
    got = collect_stream(spark, pay_timeout_stream(stream, 900_000, "10 seconds"))
    events = spark.read.parquet(src)
    want = sequences.followed_within(events, ["user_name", "order_id"], "event_type", "ts_ms", "create", "pay", 900_000)
    assert rows(got) == rows(want) and rows(got)


HIT_SENTINEL = {"user_name": "~end", "url": "/end", "ts_ms": 4_000_000_000_000, "recv_ms": 4_000_000_000_000}


def hits_stream(spark, sf_mid):
    src = f"{sf_mid}/page_hits.parquet"
    folder, _ = time_sliced_files(src, 4, HIT_SENTINEL)
    stream = spark.readStream.schema(spark.read.parquet(src).schema).option("maxFilesPerTrigger", 1).parquet(folder)
    return stream, spark.read.parquet(src)


def without_sentinel(df):
    return df.where(F.col("user_name") != "~end")


def test_sequence_streams_equal_batch(spark, sf_mid):
    from shopstream.streaming import patterns

    stream, hits = hits_stream(spark, sf_mid)
    order = ["ts_ms", "url"]
    got = without_sentinel(collect_stream(spark, patterns.running_count_stream(stream)))
    want = sequences.running_count(hits, "user_name", order).select("user_name", "ts_ms", "url", "running_count")
    assert rows(got) == rows(want)
    stream, hits = hits_stream(spark, sf_mid)
    got = without_sentinel(collect_stream(spark, patterns.moving_average_stream(stream)))
    want = sequences.moving_average(hits, "user_name", order, "ts_ms", 3, "avg_ts").select("user_name", "ts_ms", "url", "avg_ts")
    assert rows(got) == rows(want)
    stream, hits = hits_stream(spark, sf_mid)
    got = without_sentinel(collect_stream(spark, patterns.count_window_stream(stream)))
    want = sequences.count_window(hits, "user_name", order, "ts_ms", 5, 5)
    assert rows(got) == rows(want)


def test_periodic_count_stream_equals_batch(spark, sf_mid):
    from shopstream.streaming import patterns

    stream, hits = hits_stream(spark, sf_mid)
    got = without_sentinel(collect_stream(spark, patterns.periodic_count_stream(stream, period_ms=10_000)))
    want = sequences.periodic_count(hits, "user_name", "ts_ms", 10_000)
    assert rows(got) == rows(want) and rows(got)


def test_rule_matches_stream_equals_batch(spark, sf_mid):
    from shopstream.operators.actions import valid_actions
    from shopstream.plans import clicks
    from shopstream.streaming import patterns

    actions = valid_actions(spark.read.parquet(f"{sf_mid}/user_actions.parquet")).withColumn("kind", clicks.action_kind())
    typed = actions.select("user_id", F.unix_millis("ts").alias("ts_ms"), "session_id", "page_id", "kind")
    src = tempfile.mkdtemp(prefix="actions-typed-")
    typed.write.mode("overwrite").parquet(f"{src}/t")
    sentinel = {"user_id": -1, "ts_ms": 4_000_000_000_000, "session_id": "~", "page_id": 0, "kind": "pay"}
    folder, schema = time_sliced_files(f"{src}/t", 4, sentinel)
    stream = spark.readStream.schema(typed.schema).option("maxFilesPerTrigger", 1).parquet(folder)
    rules = [(int(spark.sql(f"SELECT unix_millis(TIMESTAMP '{v}')").first()[0]), a, b) for v, a, b in clicks.BEHAVIOUR_RULES]
    got = collect_stream(spark, patterns.rule_matches_stream(stream, rules)).where("user_id <> -1")
    want = sequences.rule_matches(actions, "user_id", ["ts", "session_id", "page_id", "kind"], "kind", "ts", clicks.BEHAVIOUR_RULES)
    assert rows(got) == rows(want) and rows(got)
