"""Message-topic feeds in the broker's record layout: ``topic, partition, offset,
timestamp, value`` (plus ``key`` when present).

Ad clicks arrive as text values ``event_ms province city user_id ad_id``, space separated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AD_FIELDS = ("event_ms", "province", "city", "user_id", "ad_id")


def _ad_parts(value: Column) -> Column:
    trimmed = F.regexp_replace(value, r"^\s+|\s+$", "")
    return F.split(trimmed, " +")


def _ad_parse_columns(value: Column) -> dict[str, Column]:
    parts = _ad_parts(value)
    return {
        "_n": F.size(parts),
        "_event_ms": F.get(parts, 0).try_cast("bigint"),
        "province": F.get(parts, 1),
        "city": F.get(parts, 2),
        "user_id": F.get(parts, 3).try_cast("bigint"),
        "ad_id": F.get(parts, 4).try_cast("bigint"),
    }


def _valid() -> Column:
    return (
        (F.col("_n") == 5)
        & F.col("_event_ms").isNotNull()
        & F.col("user_id").isNotNull()
        & F.col("ad_id").isNotNull()
    )


def parse_ad_clicks(feed: DataFrame, keep_value: bool = False) -> DataFrame:
    """Typed ad clicks from topic records; records whose value does not parse are dropped.

    A value is trimmed of outer white space (carriage returns included) and split on runs
    of spaces; it parses when it has exactly five fields with integer time, user and ad.
    """
    parsed = feed.withColumns(_ad_parse_columns(F.col("value"))).where(_valid())
    cols = [
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("broker_time"),
        F.timestamp_millis("_event_ms").alias("event_time"),
        "province",
        "city",
        "user_id",
        "ad_id",
    ]
    if keep_value:
        cols.append("value")
    return parsed.select(*cols)


def rejected_ad_clicks(feed: DataFrame) -> DataFrame:
    """The records whose value does not parse, with their position in the topic."""
    return feed.withColumns(_ad_parse_columns(F.col("value"))).where(~F.coalesce(_valid(), F.lit(False))).select(
        "topic", "partition", "offset", "value"
    )


def offset_ranges(records: DataFrame) -> DataFrame:
    """Per topic and partition: first offset, offset after the last, and message count."""
    return records.groupBy("topic", "partition").agg(
        F.min("offset").alias("from_offset"),
        (F.max("offset") + 1).alias("until_offset"),
        F.count("*").alias("messages"),
    )


def encode_messages(df: DataFrame, key: str, fields: list[str] | None = None) -> DataFrame:
    """Rows as keyed JSON messages: ``key`` text and a JSON object of the chosen fields."""
    cols = fields or df.columns
    return df.select(F.col(key).cast("string").alias("key"), F.to_json(F.struct(*cols)).alias("value"))
