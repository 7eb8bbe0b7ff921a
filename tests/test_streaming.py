"""Streams over several files and across restarts give the batch results."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shopstream.operators import activity, ads
from shopstream.operators.cdc import distinct_changes, normalize_changes
from shopstream.streaming import ad_monitor, feeds, sinks


def split_table(src, parts, shuffle_seed=None):
    """Write ``src`` as ``parts`` Parquet files in a new folder; returns (folder, files)."""
    table = pq.read_table(src)
    if shuffle_seed is not None:
        import numpy as np

        order = np.random.default_rng(shuffle_seed).permutation(table.num_rows)
        table = table.take(order)
    folder = tempfile.mkdtemp(prefix="stream-src-")
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return folder, paths


def hold_back(path):
    """Move a file out of the watched folder; returns a function that brings it back."""
    import shutil

    aside = os.path.join(tempfile.mkdtemp(prefix="held-"), os.path.basename(path))
    shutil.move(path, aside)
    return lambda: shutil.move(aside, path)


def stream_of(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_first_seen_devices_over_batches_and_restart(spark, sf_mid):
    src = f"{sf_mid}/app_log_lines.parquet"
    schema = spark.read.parquet(src).schema
    folder, paths = split_table(src, 4, shuffle_seed=1)
    release = hold_back(paths[-1])
    out = tempfile.mkdtemp(prefix="stream-out-")
    feeds.daily_first_seen_stream(spark, stream_of(spark, folder, schema), out)
    release()  # the last file arrives after a restart
    got = feeds.daily_first_seen_stream(spark, stream_of(spark, folder, schema), out)
    want = activity.first_seen(activity.startups(spark.read.parquet(src)))
    assert rows(got) == rows(want)


def test_order_documents_keep_newest(spark, sf_mid):
    src = f"{sf_mid}/order_messages.parquet"
    schema = spark.read.parquet(src).schema
    folder, _ = split_table(src, 3, shuffle_seed=2)
    out = tempfile.mkdtemp(prefix="stream-out-")
    got = feeds.order_documents_stream(spark, stream_of(spark, folder, schema), out)
    from shopstream.sources import json_feeds

    msgs = spark.read.parquet(src)
    want = feeds.newest_per_order(json_feeds.order_document(json_feeds.parse_orders(msgs)).select(*feeds.ORDER_DOC.fieldNames()))
    assert rows(got.select(*feeds.ORDER_DOC.fieldNames())) == rows(want)


def test_change_capture_exactly_once(spark, sf_mid):
    src = f"{sf_mid}/change_records.parquet"
    schema = spark.read.parquet(src).schema
    folder, paths = split_table(src, 3)
    out = tempfile.mkdtemp(prefix="stream-out-")
    feeds.capture_changes(spark, stream_of(spark, folder, schema), out)
    # Redeliver the first file under a new name, then restart.
    import shutil

    shutil.copy(paths[0], os.path.join(folder, "part-900-redelivered.parquet"))
    got = feeds.capture_changes(spark, stream_of(spark, folder, schema), out)
    want = normalize_changes(distinct_changes(spark.read.parquet(src)))
    assert got.count() == want.count()
    assert rows(got.select("seq", "type", "ts_ms")) == rows(want.select("seq", "type", "ts_ms"))


def test_files_hold_many_whole_deliveries(spark):
    folder = tempfile.mkdtemp(prefix="deliveries-")
    sinks.deliver_in_batches(spark.range(0, 1037, 1, 2), 0, folder, 10, per_file=20)
    got = spark.read.parquet(folder).withColumn("file", F.input_file_name())
    assert sorted(r["id"] for r in got.collect()) == list(range(1037))
    deliveries = got.groupBy("delivery").agg(F.count("*").alias("n"), F.countDistinct("file").alias("files")).collect()
    assert all(r["files"] == 1 for r in deliveries)
    # both tasks end with a short delivery: 518 and 519 rows
    assert sorted(r["n"] for r in deliveries) == [8, 9] + [10] * 102
    assert got.select("file").distinct().count() == 6


def test_ad_monitor_feedback_matches_batch_form(spark, sf_mid):
    src = f"{sf_mid}/ad_click_feed.parquet"
    schema = spark.read.parquet(src).schema
    parts = 4
    folder, paths = split_table(src, parts)
    out = tempfile.mkdtemp(prefix="stream-out-")
    stores = ad_monitor.run_ad_monitor(spark, stream_of(spark, folder, schema), out, threshold=2)
    got = stores.daily_totals()
    # Batch form: each file is one micro-batch; a value counts in the batch it first appears.
    tagged = [spark.read.parquet(p).withColumn("batch_id", F.lit(i)) for i, p in enumerate(paths)]
    feed = tagged[0]
    for t in tagged[1:]:
        feed = feed.unionByName(t)
    from shopstream.sources.topic import parse_ad_clicks

    parsed = parse_ad_clicks(feed.withColumnRenamed("batch_id", "_b"), keep_value=True)
    first = feed.select("value", "batch_id").groupBy("value").agg(F.min("batch_id").alias("batch_id"))
    clicks_ = parsed.dropDuplicates(["value"]).join(first, "value").withColumn("date", F.date_format("event_time", "yyyy-MM-dd"))
    want = ads.clean_clicks_by_batch(clicks_, "batch_id", threshold=2).select("date", "user_id", "ad_id", "click_count")
    assert rows(got) == rows(want)
    listed = stores.blacklist().count()
    assert listed > 0


def test_run_every_rolls_files_by_interval(spark, sf_mid):
    from shopstream.streaming.runner import run_every

    src = f"{sf_mid}/page_hits.parquet"
    schema = spark.read.parquet(src).schema
    folder, _ = split_table(src, 2)
    out = tempfile.mkdtemp(prefix="stream-out-")
    query = run_every(stream_of(spark, folder, schema).select("user_name", "url", "ts_ms"), f"{out}/_checkpoint", "1 second",
                      sink={"format": "parquet", "path": f"{out}/files", "options": {"maxRecordsPerFile": 1000}})
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    landed = spark.read.parquet(f"{out}/files")
    want = spark.read.parquet(src).select("user_name", "url", "ts_ms")
    assert landed.exceptAll(want).count() == 0 and want.exceptAll(landed).count() == 0


def test_a_job_goes_on_where_its_run_stopped(spark, sf_small):
    """Called twice with one run id, with a new file in between, a job loses and repeats nothing."""
    import uuid

    from shopstream.plans import activity as reports

    folder, paths = split_table(f"{sf_small}/app_log_lines.parquet", 3, shuffle_seed=4)
    base = tempfile.mkdtemp(prefix="resumed-")
    os.symlink(folder, f"{base}/app_log_lines.parquet")
    for job, batch in (
        (reports.daily_active_devices_job, reports.daily_first_seen),
        (reports.log_collector_job, None),
    ):
        release, run = hold_back(paths[-1]), uuid.uuid4().hex
        job(spark, base, run_id=run).count()
        release()
        again = job(spark, base, run_id=run)
        assert rows(again) == rows(batch(spark, base) if batch else job(spark, base))
