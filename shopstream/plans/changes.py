"""Change-capture reports over database change envelopes (``change_records``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.operators import cdc
from shopstream.sources.tables import read_table, stream_table
from shopstream.streaming import feeds
from shopstream.workspace import job_folder

CAPTURED_TABLE = "brand"

_DISTINCT_CTE = """
WITH c AS (SELECT DISTINCT ON (seq) * FROM change_records)
"""

CHANGE_CAPTURE_SQL = _DISTINCT_CTE + """
SELECT seq, split_part(topic, '.', 2) AS database, split_part(topic, '.', 3) AS table_name,
       coalesce(before, MAP {}) AS before, coalesce(after, MAP {}) AS after,
       CASE WHEN lower(op) = 'create' THEN 'insert' ELSE lower(op) END AS type, ts_ms
FROM c
"""

CDC_RETRACT_ROWS_SQL = _DISTINCT_CTE + """
SELECT seq, true AS is_add, split_part(topic, '.', 3) AS table_name, coalesce(after, MAP {}) AS row
FROM c WHERE lower(op) IN ('read', 'create', 'update')
UNION ALL
SELECT seq, false, split_part(topic, '.', 3), coalesce(before, MAP {}) FROM c WHERE lower(op) IN ('delete', 'update')
"""

CDC_APPLY_SQL = _DISTINCT_CTE + """
, e AS (
    SELECT seq, true AS is_add, coalesce(after, MAP {}) AS row FROM c
    WHERE split_part(topic, '.', 3) = 'brand' AND lower(op) IN ('read', 'create', 'update')
    UNION ALL
    SELECT seq, false, coalesce(before, MAP {}) FROM c
    WHERE split_part(topic, '.', 3) = 'brand' AND lower(op) IN ('delete', 'update')
),
k AS (SELECT row['id'] AS id, seq, is_add, row FROM e WHERE row['id'] IS NOT NULL),
last AS (SELECT id, arg_max(is_add, (seq, is_add)) AS is_add, arg_max(row, (seq, is_add)) AS row FROM k GROUP BY id)
SELECT id, row['tm_name'] AS tm_name, row['logo_url'] AS logo_url FROM last WHERE is_add
"""


def _changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "change_records")


def cdc_retract_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Add and retract rows of every distinct change."""
    return cdc.retract_rows(cdc.distinct_changes(_changes(spark, base_dir)))


def cdc_insert_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Created brand rows as camelCase messages; also published as JSON to the brand topic."""
    messages = cdc.insert_messages(cdc.distinct_changes(_changes(spark, base_dir)), CAPTURED_TABLE)
    folder = job_folder(spark, "cdc_insert_messages")
    messages.select(F.col("seq").cast("string").alias("key"), F.to_json("fields").alias("value")).write.mode(
        "overwrite"
    ).json(f"{folder}/{CAPTURED_TABLE}")
    return messages


def cdc_apply(spark: SparkSession, base_dir: str) -> DataFrame:
    """The brand table after every change, from an empty snapshot; stored and read back."""
    rows = cdc.apply_changes(_changes(spark, base_dir), CAPTURED_TABLE, "id").select(
        "id", F.col("row").getItem("tm_name").alias("tm_name"), F.col("row").getItem("logo_url").alias("logo_url")
    )
    path = f"{job_folder(spark, 'cdc_apply')}/{CAPTURED_TABLE}"
    rows.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def change_capture_job(spark: SparkSession, base_dir: str, run_id: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming change capture: normalised changes, exactly once, read back."""
    changes = stream_table(spark, base_dir, "change_records", max_files_per_trigger)
    return feeds.capture_changes(spark, changes, job_folder(spark, "change_capture", run_id))
