"""Loads and round trips through storage: clicks delivered in several file formats, a partitioned action
table, a warehouse snapshot of the profiles, and a cell (row key, family, qualifier, value) layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopstream.functions.times import from_epoch_ms
from shopstream.plans.common import DEFAULT_RUN_ID, write_report
from shopstream.sources import files, mixed
from shopstream.sources.tables import read_table
from shopstream.workspace import job_folder, prepare_session, shared_root

PROFILES_TABLE = "user_profiles_snapshot"
CELL_FAMILY = "info"

ACTIONS_SQL = "SELECT * FROM user_actions"
PROFILES_SQL = "SELECT * FROM user_profiles"
PROFILE_CELLS_SQL = """
SELECT CAST(user_id AS VARCHAR) AS row_key, 'info' AS family, qualifier, value FROM (
    UNPIVOT (SELECT user_id, username, name, CAST(age AS VARCHAR) AS age, professional, city, sex FROM user_profiles)
    ON username, name, age, professional, city, sex INTO NAME qualifier VALUE value
)
"""


def actions_partitioned_write(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the action log partitioned by day, replacing earlier contents; read it back."""
    actions = read_table(spark, base_dir, "user_actions")
    return files.parquet_io(actions, f"{job_folder(spark, 'actions_by_day')}", partition_by=["date"])


def warehouse_snapshot(spark: SparkSession, base_dir: str, table: str = PROFILES_TABLE) -> DataFrame:
    """Replace a catalog table and a Parquet copy with the profiles; scan the table by name."""
    profiles = read_table(spark, base_dir, "user_profiles")
    files.parquet_io(profiles, f"{shared_root(spark)}/parquet/{table}")
    return files.catalog_table_io(profiles, table, f"{shared_root(spark)}/warehouse/{table}")


def cell_table_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the profiles as cells, rebuild the rows from them, and return the cells.

    Raises when the rebuilt rows differ from the input."""
    profiles = read_table(spark, base_dir, "user_profiles")
    path = job_folder(spark, "profile_cells")
    files.to_cells(profiles, "user_id", CELL_FAMILY).write.mode("overwrite").parquet(path)
    cells = spark.read.parquet(path)
    rebuilt = files.from_cells(cells, profiles.schema, "user_id")
    if rebuilt.exceptAll(profiles).limit(1).count() or profiles.exceptAll(rebuilt).limit(1).count():
        raise AssertionError("cells do not rebuild the profiles")
    return cells


def load_click_files(spark: SparkSession, folders: dict[str, str], run_id: str = DEFAULT_RUN_ID) -> DataFrame:
    """Clicks delivered as ``csv``, ``json`` and ``tab`` files (a folder each) in one table partitioned by day.

    Records that do not fit the columns go to the report ``rejected_clicks``, as text with their format.
    ``loaded_clicks`` has rows and files per day.  Spark sizes the files: small days get one, large ones several.
    """
    prepare_session(spark)
    schema = StructType.fromDDL("user_name string, url string, ts_ms bigint, recv_ms bigint")
    # stored first, so that the files are parsed once, with all their columns
    records = write_report(mixed.read_deliveries(spark, folders, schema), "delivered_clicks", run_id)
    write_report(records.where("rejected is not null"), "rejected_clicks", run_id, ["format", "rejected"])
    day = F.date_format(from_epoch_ms("ts_ms"), "yyyy-MM-dd")
    clicks = records.where("rejected is null").select(day.alias("date"), *schema.fieldNames())
    table = files.parquet_io(clicks.hint("rebalance", "date"), job_folder(spark, "clicks_by_day"), partition_by=["date"])
    per_file = table.groupBy("date", "_metadata.file_path").agg(F.count("*").alias("n"))
    per_day = per_file.groupBy("date").agg(F.sum("n").alias("rows"), F.count("*").alias("files"))
    write_report(per_day, "loaded_clicks", run_id)
    return table
