"""File, catalog and database sources and sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row (``value``) per line of a file or folder of text files."""
    return spark.read.text(path)


def scan_delimited(spark: SparkSession, path: str, schema: StructType | str, sep: str = ",") -> DataFrame:
    """A typed table from delimited lines; blanks around fields are ignored."""
    return (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("ignoreLeadingWhiteSpace", True)
        .option("ignoreTrailingWhiteSpace", True)
        .csv(path)
    )


def scan_json(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """JSON lines; the schema is inferred when not given (batch only)."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.json(path)


def parquet_io(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> DataFrame:
    """Write a Parquet data set and read it back with the same schema."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def catalog_table_io(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Replace a catalog table with ``df`` (stored at ``path`` when given) and scan it by name."""
    writer = df.write.mode("overwrite").format("parquet")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def scan_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    slices: int = 1,
) -> DataFrame:
    """A database table, or the rows with ``lower <= column <= upper`` read in ``slices``
    parallel ranges.  Spark's bounds only split the range, so the range is also filtered."""
    if column is None:
        return spark.read.jdbc(url, table, properties=properties)
    df = spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper + 1,
                         numPartitions=slices, properties=properties)
    return df.where(F.col(column).between(lower, upper))


def sink_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str], batch_size: int = 1000) -> None:
    """Append rows to a database table in batched inserts."""
    df.write.mode("append").option("batchsize", batch_size).jdbc(url, table, properties=properties)


def to_cells(df: DataFrame, row_key: str, family: str) -> DataFrame:
    """Rows as ``(row_key, family, qualifier, value)`` cells; nulls give no cell."""
    others = [c for c in df.columns if c != row_key]
    cells = F.array(*[F.struct(F.lit(c).alias("qualifier"), F.col(c).cast("string").alias("value")) for c in others])
    return (
        df.select(F.col(row_key).cast("string").alias("row_key"), F.inline(cells))
        .where(F.col("value").isNotNull())
        .select("row_key", F.lit(family).alias("family"), "qualifier", "value")
    )


def from_cells(cells: DataFrame, schema: StructType, row_key: str) -> DataFrame:
    """Rebuild typed rows from cells: one pivot over the known qualifiers, then casts."""
    qualifiers = [f.name for f in schema.fields if f.name != row_key]
    wide = cells.groupBy("row_key").pivot("qualifier", qualifiers).agg(F.first("value"))
    return wide.select(
        *[
            (F.col("row_key") if f.name == row_key else F.col(f.name)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def inline_table(spark: SparkSession, rows: list[tuple], schema: StructType | str) -> DataFrame:
    """A small literal table (a lookup or parameter list) to join against."""
    return spark.createDataFrame(rows, schema)


def stream_lines(spark: SparkSession, path: str, schema: str, sep: str = ",") -> DataFrame:
    """A stream of delimited text lines from a folder, trimmed and typed by a DDL schema."""
    lines = spark.readStream.text(path)
    opts = {"sep": sep, "ignoreLeadingWhiteSpace": "true", "ignoreTrailingWhiteSpace": "true"}
    return lines.select(F.from_csv(F.col("value"), schema, opts).alias("r")).select("r.*")


def stream_topic(spark: SparkSession, servers: str, topics: str, starting: str = "earliest", **options) -> DataFrame:
    """Records of broker topics, from the earliest offsets or explicit per-partition JSON
    offsets.  Needs Spark's Kafka connector on the class path."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topics)
        .option("startingOffsets", starting)
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(
        "topic", "partition", "offset", "timestamp", F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value")
    )


def sink_topic(stream: DataFrame, servers: str, topic: str, checkpoint: str):
    """Publish ``key``/``value`` messages to a broker topic (needs the Kafka connector)."""
    return (
        stream.select("key", "value")
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .start()
    )


def preview(stream: DataFrame, name: str, output_mode: str = "append"):
    """Show a running query's output in an in-memory table named ``name``."""
    return stream.writeStream.format("memory").queryName(name).outputMode(output_mode).start()


def sql_view(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Register ``df`` (a table or a stream) as a view and run SQL over it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql)
