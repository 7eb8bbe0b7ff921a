"""Ad-click reports over the click topic (``ad_click_feed``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.operators import ads
from shopstream.sources import topic
from shopstream.sources.tables import read_table, stream_table
from shopstream.streaming import ad_tables
from shopstream.streaming.ad_monitor import AdMonitorStores, run_ad_monitor
from shopstream.streaming.runner import run_available
from shopstream.workspace import job_folder

# Micro-batch length of the live monitor; the batch form of the feedback loop groups
# records by broker time into batches this long.
BATCH_MS = 5000

CLICKS_CTE = r"""
WITH p AS (
    SELECT *, string_split_regex(regexp_replace(value, '^\s+|\s+$', '', 'g'), ' +') AS parts FROM ad_click_feed
),
v AS (
    SELECT topic, "partition", "offset", "timestamp", value,
           TRY_CAST(parts[1] AS BIGINT) AS event_ms, parts[2] AS province, parts[3] AS city,
           TRY_CAST(parts[4] AS BIGINT) AS user_id, TRY_CAST(parts[5] AS BIGINT) AS ad_id
    FROM p WHERE len(parts) = 5
),
ok AS (
    SELECT * FROM v WHERE event_ms IS NOT NULL AND user_id IS NOT NULL AND ad_id IS NOT NULL
),
clicks AS (
    SELECT DISTINCT value, event_ms, province, city, user_id, ad_id,
           strftime(epoch_ms(event_ms), '%Y-%m-%d') AS date
    FROM ok
),
daily AS (
    SELECT date, user_id, ad_id, count(*) AS click_count FROM clicks GROUP BY ALL
),
listed AS (
    SELECT user_id, min(date) AS first_date FROM daily WHERE click_count > 20 GROUP BY user_id
)
"""

AD_CLICK_PARSE_SQL = CLICKS_CTE + """
SELECT topic, "partition" AS partition, "offset" AS "offset", "timestamp" AS broker_time, epoch_ms(event_ms) AS event_time,
       province, city, user_id, ad_id FROM ok
"""
AD_USER_DAILY_CLICKS_SQL = CLICKS_CTE + "SELECT * FROM daily"
AD_BLACKLIST_SQL = CLICKS_CTE + "SELECT * FROM listed"
UNLISTED_USER_CLICKS_SQL = CLICKS_CTE + "SELECT * FROM daily WHERE user_id NOT IN (SELECT user_id FROM listed)"
AD_CITY_DAILY_STATS_SQL = CLICKS_CTE + "SELECT date, province, city, ad_id, count(*) AS click_count FROM clicks GROUP BY ALL"
AD_PROVINCE_TOP_THREE_SQL = CLICKS_CTE + """
SELECT date, province, CAST(rank AS INTEGER) AS rank, ad_id, click_count FROM (
    SELECT date, province, ad_id, count(*) AS click_count,
           row_number() OVER (PARTITION BY date, province ORDER BY count(*) DESC, ad_id) AS rank
    FROM clicks GROUP BY date, province, ad_id
) WHERE rank <= 3
"""
AD_CLICK_TREND_SQL = CLICKS_CTE + """
, m AS (SELECT date_trunc('minute', epoch_ms(event_ms)) AS minute, ad_id, count(*) AS click_count FROM clicks GROUP BY ALL)
SELECT strftime(minute, '%Y-%m-%d') AS date, strftime(minute, '%H') AS hour, strftime(minute, '%M') AS minute,
       ad_id, click_count
FROM m WHERE minute >= (SELECT max(minute) FROM m) - INTERVAL 59 MINUTE
"""
OFFSET_AUDIT_SQL = """
SELECT topic, "partition" AS partition, min("offset") AS from_offset, max("offset") + 1 AS until_offset, count(*) AS messages
FROM ad_click_feed GROUP BY ALL
"""


def _feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ad_click_feed")


def _clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    return ads.distinct_clicks(_feed(spark, base_dir))


def ad_click_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed clicks of every parseable record; the rest go to a quarantine folder."""
    feed = _feed(spark, base_dir)
    topic.rejected_ad_clicks(feed).write.mode("overwrite").parquet(f"{job_folder(spark, 'ad_click_quarantine')}")
    return topic.parse_ad_clicks(feed)


def ad_user_daily_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks per day, user and ad."""
    return ads.user_daily_clicks(_clicks(spark, base_dir))


def ad_blacklist(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users with more than 20 clicks on one ad in one day, with the first such day."""
    return ads.blacklist(ads.user_daily_clicks(_clicks(spark, base_dir)))


def unlisted_user_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily user-ad clicks of users not on the blacklist."""
    daily = ads.user_daily_clicks(_clicks(spark, base_dir))
    return ads.unlisted_clicks(daily, ads.blacklist(daily))


def ad_city_daily_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks per day, province, city and ad."""
    return ads.city_daily_stats(_clicks(spark, base_dir))


def ad_province_top3(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three most clicked ads per day and province."""
    return ads.province_top(ads.city_daily_stats(_clicks(spark, base_dir)), 3)


def ad_click_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks per ad and minute over the last hour of event time."""
    feed = _feed(spark, base_dir)
    return ads.click_trend(ads.distinct_clicks(feed), 60, times=topic.parse_ad_clicks(feed))


def offset_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offset range and message count per topic partition."""
    return topic.offset_ranges(_feed(spark, base_dir))


def ad_clean_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The blacklist feedback loop over 5-second micro-batches of broker time.

    Each distinct value counts once, in the batch of its first delivery.  Returns the kept
    counts per day, user and ad, with the batch in which the user was listed (null if never).
    """
    parsed = topic.parse_ad_clicks(_feed(spark, base_dir), keep_value=True)
    first = parsed.groupBy("value").agg(F.min_by(F.struct("event_time", "user_id", "ad_id", "broker_time"), "broker_time").alias("c"))
    clicks = first.select("c.*").withColumns(
        {
            "date": F.date_format("event_time", "yyyy-MM-dd"),
            "batch_id": F.floor(F.unix_millis("broker_time") / BATCH_MS),
        }
    )
    return ads.clean_clicks_by_batch(clicks, "batch_id", ads.BLACKLIST_THRESHOLD)


def ad_click_monitor_job(spark: SparkSession, base_dir: str, run_id: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the live monitor over the click topic; return the daily user-ad counts it stored."""
    folder = job_folder(spark, "ad_click_monitor", run_id)
    stores = run_ad_monitor(spark, stream_table(spark, base_dir, "ad_click_feed", max_files_per_trigger), folder)
    return stores.daily_totals()


def offset_audit_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offset ranges recorded per micro-batch while reading the topic from the start,
    folded to one range per topic partition."""
    folder = job_folder(spark, "offset_audit")

    def record(batch: DataFrame, batch_id: int) -> None:
        topic.offset_ranges(batch).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{folder}/ranges/batch_id={batch_id}"
        )

    run_available(stream_table(spark, base_dir, "ad_click_feed"), f"{folder}/_checkpoint", process=record)
    ranges = spark.read.parquet(f"{folder}/ranges")
    return ranges.groupBy("topic", "partition").agg(
        F.min("from_offset").alias("from_offset"),
        F.max("until_offset").alias("until_offset"),
        F.sum("messages").alias("messages"),
    )


def _tables(spark: SparkSession, base_dir: str, run_id: str | None) -> AdMonitorStores:
    """The stored ad tables, brought up to date; reports with the same ``run_id`` share one read of the topic."""
    return ad_tables.keep_tables(spark, stream_table(spark, base_dir, "ad_click_feed"), job_folder(spark, "ad_tables", run_id))


def user_daily_clicks_table(spark: SparkSession, base_dir: str, run_id: str | None = None) -> DataFrame:
    """Clicks per day, user and ad, from the stored tables."""
    return _tables(spark, base_dir, run_id).daily_totals()


def blacklist_table(spark: SparkSession, base_dir: str, run_id: str | None = None) -> DataFrame:
    """Users with more than 20 clicks on one ad in one day, from the stored tables."""
    return _tables(spark, base_dir, run_id).listed.log().groupBy("user_id").agg(F.min("first_date").alias("first_date"))


def city_daily_stats_table(spark: SparkSession, base_dir: str, run_id: str | None = None) -> DataFrame:
    """Clicks per day, province, city and ad, from the stored tables."""
    return _tables(spark, base_dir, run_id).city_totals()


def province_top_table(spark: SparkSession, base_dir: str, run_id: str | None = None) -> DataFrame:
    """The three most clicked ads per day and province, from the stored tables."""
    return _tables(spark, base_dir, run_id).province_ranks()


def click_trend_table(spark: SparkSession, base_dir: str, run_id: str | None = None) -> DataFrame:
    """Clicks per ad and minute over the last hour, from the stored tables."""
    return _tables(spark, base_dir, run_id).minute_trend()
