"""Daily active devices from app start-up logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.functions.times import to_epoch_ms
from shopstream.sources.json_feeds import STARTUP, parse_app_logs

FIRST_SEEN_FIELDS = ("uid", "appid", "area", "os", "ch", "type", "vs")


def startups(lines: DataFrame) -> DataFrame:
    """Start-up logs: JSON bodies whose type is exactly ``startup`` and whose device is set."""
    return (
        parse_app_logs(lines)
        .where((F.col("type") == STARTUP) & F.col("mid").isNotNull())
        .withColumn("log_date", F.date_format("recv_ts", "yyyy-MM-dd"))
    )


def earliest_startups(starts: DataFrame) -> DataFrame:
    """The earliest start-up row per device and day (by receive time, ties by body).

    ``min_by`` keeps the earliest row's fields; the aggregate is partial before the shuffle,
    so a busy device sends one row per task, not all its logs.
    """
    earliest = F.min_by(F.struct("recv_ts", "body", *FIRST_SEEN_FIELDS), F.struct("recv_ts", "body"))
    return starts.groupBy("mid", "log_date").agg(earliest.alias("_r")).select("mid", "log_date", "_r.*")


def first_seen(starts: DataFrame) -> DataFrame:
    """Each device's first start-up per UTC day."""
    return earliest_startups(starts).select(
        "mid",
        "uid",
        "appid",
        "area",
        "os",
        "ch",
        F.col("type").alias("log_type"),
        "vs",
        "log_date",
        F.date_format("recv_ts", "HH").alias("log_hour"),
        F.date_format("recv_ts", "HH:mm").alias("log_hour_minute"),
        to_epoch_ms("recv_ts").alias("ts"),
    )


def dau_total(first: DataFrame) -> DataFrame:
    return first.groupBy("log_date").agg(F.count("*").alias("active_devices"))


def dau_by_hour(first: DataFrame) -> DataFrame:
    """Devices by the hour of their first start-up of the day; hours sum to the day total."""
    return first.groupBy("log_date", "log_hour").agg(F.count("*").alias("new_devices"))
