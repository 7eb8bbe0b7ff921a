"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.workspace import job_folder

#: Runs of characters between ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


#: Stored tables of this process that are still there.
MADE: list[str] = []


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back.

    The lineage ends at the files, so a lost executor costs only its running tasks, and the
    planner knows the table's real size when it chooses a join.
    """
    spark = df.sparkSession
    path = job_folder(spark, f"llm/{name}")
    MADE.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def remove_stored(spark: SparkSession, keep: int = 0) -> None:
    """Delete the tables that ``stored`` has written in this process, but for the last ``keep``.

    Results that still read them fail afterwards, so write those first.
    """
    while len(MADE) > keep:
        _delete(spark, MADE.pop(0))


def remove_tables(*tables: DataFrame) -> None:
    """Delete tables that ``stored`` returned and that no later step reads."""
    for table in tables:
        runs = {file.rsplit("/", 2)[-2] for file in table.inputFiles()}
        for path in [p for p in MADE if p.rsplit("/", 1)[1] in runs]:
            MADE.remove(path)
            _delete(table.sparkSession, path)


def _delete(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete a query's shuffle files when it ends, not when the driver collects garbage.

    Operators of several jobs end each job in a stored table, so the files have no later use.
    """
    spark.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def rows_listed(texts: DataFrame, listed: DataFrame, key: str) -> DataFrame:
    """Rows of ``texts`` whose ``key`` is in the stored table ``listed``, with the columns of both.

    Where the join shuffles, Spark first drops texts by a Bloom filter of the listed keys.  It
    has at most 8 MB: with more than a few million keys, more of the other texts are shuffled
    too, and the result is the same.
    """
    bloom = "spark.sql.optimizer.runtime.bloomFilter"
    for name, value in {
        "applicationSideScanSizeThreshold": "0",
        "creationSideThreshold": "128m",
        "expectedNumItems": "4000000",
        "numBits": "67108864",
    }.items():
        texts.sparkSession.conf.set(f"{bloom}.{name}", value)
    # Spark makes the filter only from rows that a comparison has narrowed; this one holds for all
    return texts.join(listed.where(F.col(key) >= -(1 << 63)), key)


def whole_text(column: str = "text") -> Column:
    """The text as a string; null counts as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def uniform(*parts: Column | str | int) -> Column:
    """A repeatable number in [0, 1) drawn from the hash of ``parts`` (nulls allowed)."""
    cells = [F.lit(p) if isinstance(p, int) else F.col(p) if isinstance(p, str) else p for p in parts]
    # nulls leave a hash unchanged, so each part brings its own null flag
    mixed = F.xxhash64(*[c for cell in cells for c in (cell, cell.isNull())])
    return F.shiftrightunsigned(F.xxhash64(mixed), 11) / F.lit(float(1 << 53))


def stratum(column: str) -> Column:
    """A never-null group label: null is a group of its own, apart from the empty string."""
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit(""))
