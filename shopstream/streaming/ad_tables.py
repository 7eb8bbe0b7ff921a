"""Stored ad-click tables that count every valid click, however late and whoever made it.

One streaming query reads the topic and keeps all tables.  A click that the topic delivers again
counts once, in whichever batch it comes.  Counts are stored per batch and added up on reading, so a
batch replayed after a restart replaces its own rows and adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.operators import ads
from shopstream.streaming.ad_monitor import AdMonitorStores
from shopstream.streaming.runner import run_available
from shopstream.streaming.store import BatchStore


def keep_tables(spark: SparkSession, feed: DataFrame, folder: str, threshold: int = ads.BLACKLIST_THRESHOLD, top: int = 3) -> AdMonitorStores:
    """Bring all tables up to date with the topic.

    Totals for the blacklist and the rankings are read only for the days a batch has clicks of.
    Nobody leaves the blacklist, but late clicks can move a user's first day to an earlier one.
    """
    tables = AdMonitorStores(spark, folder)

    def process(batch: DataFrame, batch_id: int) -> None:
        clicks = tables.new_clicks(batch, batch_id).persist()
        daily, city = ads.user_daily_clicks(clicks).persist(), ads.city_daily_stats(clicks).persist()
        tables.daily.write(daily, batch_id)
        tables.city.write(city, batch_id)
        minute = F.date_trunc("minute", "event_time").alias("minute")
        tables.trend.write(clicks.groupBy(minute, "ad_id").agg(F.count("*").alias("click_count")), batch_id)
        clicks.unpersist()
        # at most as many days as the batch covers
        days = F.col("date").isin([r[0] for r in city.select("date").distinct().collect()])

        def with_earlier(counts: DataFrame, store: BatchStore, group: list[str]) -> DataFrame:
            """The batch's counts, and those that earlier batches stored for the same groups."""
            earlier = store.log(batch_id, days).select(*counts.columns)
            return counts.unionByName(earlier.join(counts.select(*group).distinct(), group, "left_semi"))

        counts = with_earlier(daily, tables.daily, ["date", "user_id"])
        totals = counts.groupBy("date", "user_id", "ad_id").agg(F.sum("click_count").alias("click_count"))
        tables.listed.write(ads.blacklist(totals, threshold).withColumn("listed_batch", F.lit(batch_id).cast("long")), batch_id)
        tables.province_top.write(ads.province_top(with_earlier(city, tables.city, ["date", "province"]), top), batch_id)
        daily.unpersist()
        city.unpersist()

    run_available(feed, f"{folder}/_checkpoint", process=process)
    return tables
