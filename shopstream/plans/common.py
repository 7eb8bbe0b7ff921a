"""Helpers shared by the report plans: stored report tables tagged with a run id."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.workspace import shared_root

DEFAULT_RUN_ID = "default"


def report_path(spark: SparkSession, report: str) -> str:
    return f"{shared_root(spark)}/reports/{report}"


def write_report(df: DataFrame, report: str, run_id: str, columns: list[str] | None = None) -> DataFrame:
    """Store a report under its run id and scan it back.

    Every attempt of a run has a folder of its own, ``run_id=<id>/attempt=<id>``, so results of
    earlier calls stay readable.  The returned DataFrame reads the stored rows, so callers get
    what was written and the lineage of the report ends here.
    """
    spark = df.sparkSession
    path = report_path(spark, report)
    cols = [c for c in (columns or df.columns) if c != "run_id"]
    body = df.select(*cols)
    run_path = f"{path}/run_id={run_id}/attempt={uuid.uuid4().hex}"
    body.write.parquet(run_path)
    stored = spark.read.schema(body.schema).parquet(run_path)
    return stored.select(F.lit(run_id).alias("run_id"), *cols)
