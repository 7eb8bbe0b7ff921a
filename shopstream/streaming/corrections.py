"""Window counts as they are given out: once on time, then again for every late row.

Rows arrive in steps: those with the same arrival time form one.  The watermark of a step is the
latest event time of earlier steps less the allowed delay.  Once it reaches a window's end, the
window's counts are given out as version 1.  A row that comes later, but within the tolerated
lateness, makes a new version; an even later one goes to a folder of its own.

What a batch needs from earlier ones is small: the latest event time, and the counts of windows
that are open or may still be corrected.  Each batch stores both anew, so a batch repeated after a
restart gives the same versions again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopstream.functions.times import floor_to, from_epoch_ms
from shopstream.operators.windows import arrival_watermarks
from shopstream.streaming.runner import run_available
from shopstream.streaming.store import BATCH, BatchStore

VERSIONS = StructType().add("start_ms", "long").add("url", "string").add("version", "integer").add("view_count", "long")
DIVERTED = (
    StructType().add("user_name", "string").add("url", "string").add("ts_ms", "long").add("start_ms", "long").add("watermark_ms", "long")
)
#: ``last`` is the batch's last step, ``earlier`` the latest event time before it and ``high`` with it.
PROGRESS = StructType().add("last", "long").add("earlier", "long").add("high", "long")


class WindowCorrections:
    def __init__(
        self, spark: SparkSession, folder: str, size_ms: int = 10_000, delay_ms: int = 2_000, lateness_ms: int = 60_000
    ):
        self.spark, self.folder = spark, folder
        self.size_ms, self.delay_ms, self.lateness_ms = size_ms, delay_ms, lateness_ms
        self.versions = BatchStore(spark, f"{folder}/versions", VERSIONS)
        self.diverted = BatchStore(spark, f"{folder}/diverted", DIVERTED)
        self.counts = BatchStore(spark, f"{folder}/counts", VERSIONS)
        self.progress = BatchStore(spark, f"{folder}/progress", PROGRESS)

    def with_watermarks(self, hits: DataFrame, last: int | None, earlier: int | None, high: int | None) -> DataFrame:
        """Hits with the watermark of their step; the step that a batch boundary cuts keeps its own."""
        before = F.when(F.col("recv_ms") > F.lit(last), F.lit(high)).otherwise(F.lit(earlier)).cast("long") - self.delay_ms
        marked = arrival_watermarks(hits, "ts_ms", "recv_ms", self.delay_ms)
        return marked.withColumn("watermark_ms", F.greatest("watermark_ms", before))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        last, earlier, high = self.progress.log(where=F.col(BATCH) == batch_id - 1).select(*PROGRESS.fieldNames()).first() or (None,) * 3
        batch = batch.persist()
        newest = batch.agg(F.max("recv_ms")).first()[0]
        same = newest == last
        before, now = batch.agg(F.max(F.when(F.col("recv_ms") < F.lit(newest), F.col("ts_ms"))), F.max("ts_ms")).first()
        latest = lambda *times: max((t for t in times if t is not None), default=None)
        reached = latest(high, now)
        state = (latest(last, newest), earlier if same else latest(high, before), reached)
        self.progress.write(self.spark.createDataFrame([state], PROGRESS), batch_id)

        start = floor_to("ts_ms", self.size_ms)
        hits = self.with_watermarks(batch, last, earlier, high).withColumn("start_ms", start)
        end = F.col("start_ms") + self.size_ms
        passed = lambda time: F.coalesce(time <= F.col("watermark_ms"), F.lit(False))
        self.diverted.write(hits.where(passed(end + self.lateness_ms)), batch_id)

        # all rows on time make one step, before those of late rows
        step = F.when(passed(end), F.col("recv_ms")).otherwise(-1)
        counted = hits.where(~passed(end + self.lateness_ms)).groupBy("start_ms", "url", step.alias("step")).agg(F.count("*").alias("n"))
        known = self.counts.log(where=F.col(BATCH) == batch_id - 1).select("start_ms", "url", F.lit(-1).alias("step"), F.col("view_count").alias("n"), "version")
        steps = counted.withColumn("version", F.lit(0)).unionByName(known).groupBy("start_ms", "url", "step")
        steps = steps.agg(F.sum("n").alias("n"), F.max("version").alias("given"))
        watermark = F.lit(reached).cast("long") - self.delay_ms
        # a step gives a version unless it has been given before or its window is still open
        fresh = ((F.col("given") == 0) & (end <= watermark)).cast("int")
        so_far = Window.partitionBy("start_ms", "url").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
        versions = steps.select(
            "start_ms", "url", fresh.alias("fresh"), F.sum(F.col("given") + fresh).over(so_far).cast("int").alias("version"), F.sum("n").over(so_far).alias("view_count")
        ).persist()
        self.versions.write(versions.where("fresh = 1"), batch_id)
        newest_count = F.max(F.struct("version", "view_count"))
        kept = versions.where(end + self.lateness_ms > watermark).groupBy("start_ms", "url").agg(newest_count.alias("v"))
        self.counts.write(kept.select("start_ms", "url", "v.*"), batch_id)
        versions.unpersist()
        batch.unpersist()

    def run(self, hits: DataFrame) -> None:
        """Process all hits there are; a later run goes on from there."""
        run_available(hits, f"{self.folder}/_checkpoint", process=self.process)

    def emitted(self, ended: bool = True) -> DataFrame:
        """All versions given out; if the input has ended, also the counts of windows still open."""
        given = self.versions.log().select(*VERSIONS.fieldNames())
        if ended:
            counts = self.counts.log()
            still = counts.where((F.col(BATCH) == counts.select(F.max(BATCH)).scalar()) & (F.col("version") == 0))
            given = given.unionByName(still.withColumn("version", F.lit(1)).select(*VERSIONS.fieldNames()))
        bounds = from_epoch_ms("start_ms").alias("window_start"), from_epoch_ms(F.col("start_ms") + self.size_ms).alias("window_end")
        return given.select(*bounds, "url", "version", "view_count")

    def too_late(self) -> DataFrame:
        """The diverted hits, with their window and the watermark they met."""
        return self.diverted.log().select("user_name", "url", "ts_ms", from_epoch_ms("start_ms").alias("window_start"), "watermark_ms")
