"""Live ad-click monitoring as one streaming query.

Each micro-batch: parse clicks (one that was delivered before is dropped),
drop users listed in earlier batches, add the rest to the daily user-ad counts, list users
whose daily count on an ad now exceeds the threshold, add city totals, re-rank the province
top three for the touched provinces, and add per-minute trend counts.

The blacklist feeds back into the filter, which a single streaming plan cannot express, so
the loop runs in ``foreachBatch`` over keyed stores.  Every store write is keyed by batch id,
so a batch replayed after a restart rewrites the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopstream.operators import ads
from shopstream.sources.topic import parse_ad_clicks
from shopstream.streaming.runner import run_available
from shopstream.streaming.store import BatchStore

DAILY = StructType().add("date", "string").add("user_id", "long").add("ad_id", "long").add("click_count", "long")
LISTED = StructType().add("user_id", "long").add("first_date", "string").add("listed_batch", "long")
CITY = (
    StructType().add("date", "string").add("province", "string").add("city", "string")
    .add("ad_id", "long").add("click_count", "long")
)
PROVINCE_TOP = (
    StructType().add("date", "string").add("province", "string").add("rank", "integer")
    .add("ad_id", "long").add("click_count", "long")
)
SEEN = (
    StructType().add("value", "string").add("event_time", "timestamp").add("province", "string").add("city", "string")
    .add("user_id", "long").add("ad_id", "long").add("date", "string")
)
TREND = StructType().add("minute", "timestamp").add("ad_id", "long").add("click_count", "long")


class AdMonitorStores:
    def __init__(self, spark: SparkSession, folder: str):
        self.seen = BatchStore(spark, f"{folder}/clicks", SEEN, ["date"])
        self.daily = BatchStore(spark, f"{folder}/user_daily_clicks", DAILY, ["date"])
        self.listed = BatchStore(spark, f"{folder}/blacklist", LISTED)
        self.city = BatchStore(spark, f"{folder}/city_daily_stats", CITY, ["date"])
        self.province_top = BatchStore(spark, f"{folder}/province_top", PROVINCE_TOP, ["date"])
        self.trend = BatchStore(spark, f"{folder}/minute_trend", TREND)

    def new_clicks(self, records: DataFrame, batch_id: int) -> DataFrame:
        """Valid clicks of the batch that were never delivered before, stored by day.

        Equal messages have equal event times, so the batch is compared only with the days it touches.
        """
        clicks = parse_ad_clicks(records, keep_value=True).withColumn("date", F.date_format("event_time", "yyyy-MM-dd"))
        return self.seen.add_unseen(clicks, batch_id, ["value"]).drop("value")

    def daily_totals(self, before: int | None = None, where=None) -> DataFrame:
        return self.daily.totals(["date", "user_id", "ad_id"], "click_count", before, where)

    def blacklist(self, before: int | None = None) -> DataFrame:
        return self.listed.latest(["user_id"], before)

    def city_totals(self) -> DataFrame:
        return self.city.totals(["date", "province", "city", "ad_id"], "click_count")

    def province_ranks(self) -> DataFrame:
        """The newest top-three of every day and province."""
        return self.province_top.groups(["date", "province"])

    def minute_trend(self, span_minutes: int = 60) -> DataFrame:
        """Clicks per ad and minute over the last ``span_minutes`` minutes stored."""
        per_minute = self.trend.totals(["minute", "ad_id"], "click_count")
        last = per_minute.select(F.max("minute")).scalar()
        recent = per_minute.where(F.col("minute") >= last - F.expr(f"INTERVAL {span_minutes - 1} MINUTES"))
        return recent.select(
            F.date_format("minute", "yyyy-MM-dd").alias("date"),
            F.date_format("minute", "HH").alias("hour"),
            F.date_format("minute", "mm").alias("minute"),
            "ad_id",
            "click_count",
        )


def process_batch(stores: AdMonitorStores, clicks: DataFrame, batch_id: int, threshold: int) -> None:
    clicks = stores.new_clicks(clicks, batch_id).persist()
    try:
        listed = stores.blacklist(before=batch_id)
        kept = clicks.join(listed.select("user_id"), "user_id", "left_anti")
        # The days this batch touched (a handful, bounded by the calendar): the stores are
        # laid out by day, so the running totals below read only those days.
        days = [r[0] for r in kept.select("date").distinct().collect()]
        touched_days = F.col("date").isin(days)
        stores.daily.write(ads.user_daily_clicks(kept), batch_id)
        touched = kept.select("user_id").distinct()
        totals = stores.daily_totals(before=batch_id + 1, where=touched_days).join(touched, "user_id", "left_semi")
        newly = (
            ads.blacklist(totals, threshold)
            .join(listed.select("user_id"), "user_id", "left_anti")
            .withColumn("listed_batch", F.lit(batch_id).cast("long"))
        )
        stores.listed.write(newly, batch_id)
        stores.city.write(ads.city_daily_stats(kept), batch_id)
        provinces = kept.select("date", "province").distinct()
        city_totals = stores.city.totals(
            ["date", "province", "city", "ad_id"], "click_count", before=batch_id + 1, where=touched_days
        )
        stores.province_top.write(
            ads.province_top(city_totals.join(provinces, ["date", "province"], "left_semi"), 3), batch_id
        )
        minutes = kept.groupBy(F.date_trunc("minute", "event_time").alias("minute"), "ad_id").agg(
            F.count("*").alias("click_count")
        )
        stores.trend.write(minutes, batch_id)
    finally:
        clicks.unpersist()


def run_ad_monitor(
    spark: SparkSession,
    feed: DataFrame,
    folder: str,
    threshold: int = ads.BLACKLIST_THRESHOLD,
) -> AdMonitorStores:
    """Run the monitor over every record available in the ``feed`` stream."""
    stores = AdMonitorStores(spark, folder)
    run_available(
        feed,
        f"{folder}/_checkpoint",
        process=lambda df, batch_id: process_batch(stores, df, batch_id, threshold),
        name=None,
    )
    return stores
