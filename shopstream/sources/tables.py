"""Open the warehouse tables of a data folder, as batch or streaming DataFrames.

A data folder holds one Parquet data set per table, ``<folder>/<table>.parquet``; each may be
a single file or a directory of part files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.workspace import prepare_session


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    prepare_session(spark)
    return spark.read.parquet(table_path(base_dir, name))


def stream_table(
    spark: SparkSession,
    base_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The table as a file stream: every file already there, then each new one.

    The file source watches a directory.  When the table is a single file, the stream
    watches its folder and admits only that file name.
    """
    prepare_session(spark)
    path = table_path(base_dir, name)
    batch = spark.read.parquet(path)
    reader = spark.readStream.schema(batch.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = batch.inputFiles()
    single_file = len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet")
    if single_file:
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)
    return reader.parquet(path)
