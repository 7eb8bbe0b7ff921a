"""Live jobs with late rows: SQL on whole tables, hand-made rows, other cuts of the stream, restarts."""

import os
import tempfile

import pytest

from shopstream.plans import clicks
from shopstream.streaming.corrections import WindowCorrections


def feed(spark, folder, rows, schema, name):
    """One more file of the stream."""
    os.makedirs(f"{folder}/in", exist_ok=True)
    path = f"{folder}/new-{name}"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
    part = next(f for f in os.listdir(path) if f.endswith(".parquet"))
    os.rename(f"{path}/{part}", f"{folder}/in/{name}.parquet")
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/in")


HITS = "user_name string, url string, ts_ms long, recv_ms long"


def test_versions_of_a_window_across_a_restart(spark):
    # url a: two clicks on time, the window closes at 12,000, then late ones in two steps
    first = [("u", "a", 1_000, 1), ("u", "a", 9_999, 2), ("v", "b", 12_000, 3), ("u", "a", 5_000, 4), ("u", "a", 5_000, 4)]
    # the step at 4 goes on in the next file; later 80,000 passes, and 1,000 is too late
    second = [("u", "a", 6_000, 4), ("u", "c", 7_000, 5), ("v", "b", 80_000, 6), ("w", "a", 1_000, 7)]
    folder = tempfile.mkdtemp(prefix="live-")
    job = WindowCorrections(spark, f"{folder}/job")
    job.run(feed(spark, folder, first, HITS, "1"))
    emitted = [tuple(r)[2:] for r in job.emitted(ended=False).orderBy("window_start", "url", "version").collect()]
    assert emitted == [("a", 1, 2), ("a", 2, 4)]
    again = WindowCorrections(spark, f"{folder}/job")
    again.run(feed(spark, folder, second, HITS, "2"))
    emitted = [tuple(r)[2:] for r in again.emitted().orderBy("window_start", "url", "version").collect()]
    assert emitted == [("a", 1, 2), ("a", 2, 4), ("a", 3, 5), ("c", 1, 1), ("b", 1, 1), ("b", 1, 1)]
    assert [tuple(r)[:3] for r in again.too_late().collect()] == [("w", "a", 1_000)]
    again.run(feed(spark, folder, [], HITS, "3"))
    assert again.emitted().count() == 6


LOGINS = "user_name string, ip_address string, event_type string, ts_ms long"


EVENTS = "user_name string, order_id string, event_type string, ts_ms long"


def cut_up(spark, source, name, order, parts):
    """The table as a folder of several files whose rows are in another order."""
    folder = tempfile.mkdtemp(prefix="live-")
    spark.read.parquet(f"{source}/{name}.parquet").repartitionByRange(parts, order).write.parquet(f"{folder}/{name}.parquet")
    return folder
