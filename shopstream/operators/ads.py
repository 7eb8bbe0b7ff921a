"""Ad-click statistics: daily counts, the click-bot blacklist, city and province totals,
and the per-minute trend."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.operators.windows import rank_within
from shopstream.sources.topic import parse_ad_clicks

BLACKLIST_THRESHOLD = 20


def distinct_clicks(feed: DataFrame) -> DataFrame:
    """Valid clicks, each distinct message value once (redeliveries dropped), with ``date``
    the UTC day of the event.  Parsing first means only valid values reach the shuffle."""
    clicks = parse_ad_clicks(feed, keep_value=True).dropDuplicates(["value"]).drop("value")
    return clicks.withColumn("date", F.date_format("event_time", "yyyy-MM-dd"))


def user_daily_clicks(clicks: DataFrame) -> DataFrame:
    return clicks.groupBy("date", "user_id", "ad_id").agg(F.count("*").alias("click_count"))


def blacklist(daily: DataFrame, threshold: int = BLACKLIST_THRESHOLD) -> DataFrame:
    """Users with more than ``threshold`` clicks on one ad in one day, with the first such day."""
    return daily.where(F.col("click_count") > threshold).groupBy("user_id").agg(F.min("date").alias("first_date"))


def unlisted_clicks(daily: DataFrame, listed: DataFrame) -> DataFrame:
    """Daily counts of users not on the list (every date of a listed user is dropped)."""
    return daily.join(listed.select("user_id"), "user_id", "left_anti").select("date", "user_id", "ad_id", "click_count")


def city_daily_stats(clicks: DataFrame) -> DataFrame:
    return clicks.groupBy("date", "province", "city", "ad_id").agg(F.count("*").alias("click_count"))


def province_top(stats: DataFrame, n: int = 3) -> DataFrame:
    """Per day and province, the ``n`` ads with most clicks over its cities (ties by ad)."""
    totals = stats.groupBy("date", "province", "ad_id").agg(F.sum("click_count").alias("click_count"))
    ranked = rank_within(totals, ["date", "province"], [F.col("click_count").desc(), F.col("ad_id").asc()], n)
    return ranked.select("date", "province", F.col("rank").cast("int").alias("rank"), "ad_id", "click_count")


def click_trend(clicks: DataFrame, span_minutes: int = 60, times: DataFrame | None = None) -> DataFrame:
    """Clicks per ad and minute over the ``span_minutes`` minutes that end with the minute of
    the latest click.

    The latest minute is a scalar subquery, not a join.  ``times`` may give any DataFrame
    with the same ``event_time`` values (for example the clicks before de-duplication,
    which have the same maximum and need no shuffle to find it).
    """
    per_minute = clicks.groupBy(F.date_trunc("minute", "event_time").alias("minute"), "ad_id").agg(
        F.count("*").alias("click_count")
    )
    source = clicks if times is None else times
    last = source.select(F.date_trunc("minute", F.max("event_time"))).scalar()
    recent = per_minute.where(F.col("minute") >= last - F.expr(f"INTERVAL {span_minutes - 1} MINUTES"))
    return recent.select(
        F.date_format("minute", "yyyy-MM-dd").alias("date"),
        F.date_format("minute", "HH").alias("hour"),
        F.date_format("minute", "mm").alias("minute"),
        "ad_id",
        "click_count",
    )


def clean_clicks_by_batch(clicks: DataFrame, batch: str = "batch_id", threshold: int = BLACKLIST_THRESHOLD) -> DataFrame:
    """The feedback loop over micro-batches, computed in one pass.

    A user is listed in the first batch where one (day, ad) count, over all batches so far,
    exceeds ``threshold``; that batch still counts, later batches of the user are dropped.
    Returns the kept clicks' counts per day, user and ad, and each user's ``listed_batch``.
    """
    per_batch = clicks.groupBy("date", "user_id", "ad_id", batch).agg(F.count("*").alias("_n"))
    running = per_batch.withColumn(
        "_total",
        F.sum("_n").over(Window.partitionBy("date", "user_id", "ad_id").orderBy(batch).rowsBetween(Window.unboundedPreceding, 0)),
    )
    listed = running.where(F.col("_total") > threshold).groupBy("user_id").agg(F.min(batch).alias("listed_batch"))
    kept = per_batch.join(listed, "user_id", "left").where(
        F.col("listed_batch").isNull() | (F.col(batch) <= F.col("listed_batch"))
    )
    return kept.groupBy("date", "user_id", "ad_id").agg(
        F.sum("_n").alias("click_count"), F.first("listed_batch").alias("listed_batch")
    )


def reach_days(clicks: DataFrame, precision: int = 14) -> DataFrame:
    """Per ad and day: clicks, and a sketch of the users who made them (``HyperLogLog``).

    Sketches of different days can be united, so this table gives the users of any span without
    the clicks.  With a precision of 14 a sketch has 16 KB at most and is off by about 0.8 percent.
    """
    return clicks.groupBy("ad_id", "date").agg(F.count("*").alias("clicks"), F.hll_sketch_agg("user_id", precision).alias("users"))


def span_reach(days: DataFrame) -> DataFrame:
    """Clicks and distinct users of every ad for each span between two of its days.

    From each first day on, the sketches are united one after another, so a span costs one union.
    """
    starts = days.select("ad_id", F.col("date").alias("from_date"))
    spans = starts.join(days.withColumnRenamed("date", "to_date"), "ad_id").where("from_date <= to_date")
    so_far = Window.partitionBy("ad_id", "from_date").orderBy("to_date").rowsBetween(Window.unboundedPreceding, 0)
    united = F.hll_sketch_estimate(F.hll_union_agg("users").over(so_far))
    return spans.select("ad_id", "from_date", "to_date", F.sum("clicks").over(so_far).alias("clicks"), united.alias("reach"))
