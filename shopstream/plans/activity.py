"""App-log reports: parsing, collection and routing, and daily active devices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.operators import activity
from shopstream.sources import json_feeds
from shopstream.sources.tables import read_table, stream_table
from shopstream.streaming import feeds
from shopstream.workspace import job_folder

_STARTUPS_CTE = """
WITH s AS (
    SELECT recv_ts, body, json_extract_string(body, '$.mid') AS mid,
           strftime(recv_ts AT TIME ZONE 'UTC', '%Y-%m-%d') AS log_date
    FROM app_log_lines
    WHERE json_valid(body) AND json_type(body) = 'OBJECT'
      AND json_extract_string(body, '$.type') = 'startup' AND json_extract_string(body, '$.mid') IS NOT NULL
),
f AS (
    SELECT mid, log_date, arg_min(body, (recv_ts, body)) AS body, min(recv_ts) AS recv_ts FROM s GROUP BY mid, log_date
)
"""

DAILY_FIRST_SEEN_SQL = _STARTUPS_CTE + """
SELECT mid, json_extract_string(body, '$.uid') AS uid, json_extract_string(body, '$.appid') AS appid,
       json_extract_string(body, '$.area') AS area, json_extract_string(body, '$.os') AS os,
       json_extract_string(body, '$.ch') AS ch, json_extract_string(body, '$.type') AS log_type,
       json_extract_string(body, '$.vs') AS vs, log_date,
       strftime(recv_ts AT TIME ZONE 'UTC', '%H') AS log_hour, strftime(recv_ts AT TIME ZONE 'UTC', '%H:%M') AS log_hour_minute,
       epoch_ms(recv_ts) AS ts
FROM f
"""
DAU_TOTAL_SQL = _STARTUPS_CTE + "SELECT log_date, count(*) AS active_devices FROM f GROUP BY log_date"
DAU_BY_HOUR_SQL = _STARTUPS_CTE + """
SELECT log_date, strftime(recv_ts AT TIME ZONE 'UTC', '%H') AS log_hour, count(*) AS new_devices FROM f GROUP BY ALL
"""

APP_LOG_PARSE_SQL = """
SELECT recv_ts,
       json_extract_string(body, '$.type') AS type, json_extract_string(body, '$.mid') AS mid,
       json_extract_string(body, '$.uid') AS uid, json_extract_string(body, '$.os') AS os,
       json_extract_string(body, '$.appid') AS appid, json_extract_string(body, '$.area') AS area,
       json_extract_string(body, '$.ch') AS ch, json_extract_string(body, '$.vs') AS vs,
       json_extract_string(body, '$.evid') AS evid,
       CASE WHEN json_type(body, '$.pgid') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(body, '$.pgid') AS INTEGER) END AS pgid,
       CASE WHEN json_type(body, '$.npgid') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(body, '$.npgid') AS INTEGER) END AS npgid,
       CASE WHEN json_type(body, '$.itemid') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(body, '$.itemid') AS INTEGER) END AS itemid
FROM app_log_lines WHERE json_valid(body) AND json_type(body) = 'OBJECT'
"""

LOG_COLLECTOR_SQL = """
SELECT CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_extract_string(body, '$.type') = 'startup'
            THEN 'startup' ELSE 'event' END AS feed,
       epoch_ms(recv_ts) AS ts, strftime(recv_ts AT TIME ZONE 'UTC', '%Y-%m-%d') AS ts_date, body
FROM app_log_lines
"""


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "app_log_lines")


def app_log_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed app logs; bodies that are not JSON objects go to a quarantine folder."""
    lines = _lines(spark, base_dir)
    json_feeds.malformed_app_logs(lines).write.mode("overwrite").parquet(job_folder(spark, "app_log_quarantine"))
    return json_feeds.parse_app_logs(lines).select(
        "recv_ts", *json_feeds.APP_LOG_TEXT_FIELDS, *json_feeds.APP_LOG_INT_FIELDS
    )


def daily_first_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each device's first start-up per day (batch form)."""
    return activity.first_seen(activity.startups(_lines(spark, base_dir)))


def dau_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active devices per day."""
    return activity.dau_total(activity.first_seen(activity.startups(_lines(spark, base_dir))))


def dau_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """New active devices per day and hour of first start-up."""
    return activity.dau_by_hour(activity.first_seen(activity.startups(_lines(spark, base_dir))))


def daily_active_devices_job(spark: SparkSession, base_dir: str, run_id: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming first-seen table of devices per day, stored and read back."""
    lines = stream_table(spark, base_dir, "app_log_lines", max_files_per_trigger)
    return feeds.daily_first_seen_stream(spark, lines, job_folder(spark, "daily_active_devices", run_id))


def log_collector_job(spark: SparkSession, base_dir: str, run_id: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming collector: routed feeds and the raw daily archive, read back."""
    lines = stream_table(spark, base_dir, "app_log_lines", max_files_per_trigger)
    return feeds.collect_logs(spark, lines, job_folder(spark, "log_collector", run_id))
