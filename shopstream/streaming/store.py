"""Keyed result tables on plain Parquet, written one micro-batch at a time.

A store keeps one folder per batch id.  Writing a batch replaces that batch's folder, so a
batch replayed after a restart changes nothing.  Readers fold the batches:

* ``latest`` - upsert semantics: per key, the row of the newest batch; tombstones delete;
* ``totals`` - increment semantics: per key, the sum of every batch's counts;
* ``groups`` - replace-group semantics: per group, the rows of the newest batch that wrote
  the group, other groups untouched.

The folding is a grouped aggregate, so reads scale with the store, and there is a single
writer per store (the streaming query that owns it).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType
from pyspark.sql.utils import AnalysisException

BATCH = "batch_id"
DELETED = "_deleted"


class BatchStore:
    """``partition_by`` lays each batch out by those columns too, so readers that filter on
    them (for example the days a batch touched) read only those folders."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, partition_by: Sequence[str] = ()):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_by = list(partition_by)

    def write(self, df: DataFrame, batch_id: int, deleted: bool = False) -> None:
        rows = df.select(*self.schema.fieldNames()).withColumn(DELETED, F.lit(deleted))
        if self.partition_by:
            # few files for each partition, however many tasks the batch has
            rows = rows.hint("rebalance", *self.partition_by)
        rows.write.mode("overwrite").partitionBy(*self.partition_by).parquet(f"{self.path}/{BATCH}={int(batch_id)}")

    def log(self, before: int | None = None, where: Column | None = None) -> DataFrame:
        """Every stored row with its batch id (and tombstone flag)."""
        full = StructType(
            list(self.schema.fields) + [StructField(DELETED, BooleanType()), StructField(BATCH, LongType())]
        )
        try:
            rows = self.spark.read.schema(full).parquet(self.path)
        except AnalysisException:
            return self.spark.createDataFrame([], full)
        rows = rows if before is None else rows.where(F.col(BATCH) < before)
        return rows if where is None else rows.where(where)

    def add_unseen(self, rows: DataFrame, batch_id: int, keys: Sequence[str]) -> DataFrame:
        """Store and return the rows whose ``keys`` no earlier row had, in this batch or before.

        Rows with equal keys must share the store's partition (their day, for example), so a batch is
        compared only with the partitions it touches.
        """
        part = self.partition_by[0]
        # columns that are not stored would be shuffled and cached too
        rows = rows.select(*self.schema.fieldNames()).dropDuplicates(list(keys)).persist()
        # days or ranges: bounded by what one batch covers
        parts = [r[0] for r in rows.select(part).distinct().collect()]
        known = self.log(before=batch_id, where=F.col(part).isin(parts)).select(*keys)
        self.write(rows.join(known, list(keys), "left_anti"), batch_id)
        rows.unpersist()
        return self.log(where=F.col(BATCH) == batch_id).select(*self.schema.fieldNames())

    def latest(self, keys: Sequence[str], before: int | None = None, where: Column | None = None) -> DataFrame:
        values = [c for c in self.schema.fieldNames() if c not in keys]
        newest = F.max_by(F.struct(DELETED, *values), F.col(BATCH))
        return (
            self.log(before, where)
            .groupBy(*keys)
            .agg(newest.alias("_r"))
            .where(~F.col(f"_r.{DELETED}"))
            .select(*keys, *[F.col(f"_r.{c}").alias(c) for c in values])
        )

    def totals(self, keys: Sequence[str], value: str, before: int | None = None, where: Column | None = None) -> DataFrame:
        return self.log(before, where).groupBy(*keys).agg(F.sum(value).alias(value))

    def groups(self, group: Sequence[str], before: int | None = None, where: Column | None = None) -> DataFrame:
        rows = self.log(before, where)
        newest = rows.withColumn("_newest", F.max(BATCH).over(Window.partitionBy(*group)))
        return newest.where(F.col(BATCH) == F.col("_newest")).select(*self.schema.fieldNames())
