"""One table from deliveries in different file formats.

Three formats are read: comma-separated text with a header (quotes doubled inside quoted fields), one JSON
object per line, and tab-separated text.  In the last, a tab, line break, carriage return or backslash
inside a field is written ``\\t``, ``\\n``, ``\\r`` or ``\\\\``, and a missing value ``\\N``.

Each reader returns the columns of the schema and ``rejected``: the text of a record that does not fit
them, else null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from shopstream.sources.json_feeds import STRICT

REJECTED = "rejected"
# Quotes are doubled, blanks belong to the value, and a line break may stand inside quotes.
CSV_OPTIONS = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
ESCAPES = {"\t": "\\t", "\n": "\\n", "\r": "\\r"}
MISSING = "\\N"


def _with_rejected(schema: StructType) -> StructType:
    return StructType([*schema.fields]).add(REJECTED, StringType())


def read_csv_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Comma-separated files.  Nothing between two commas is a missing value, ``""`` an empty text.

    Line breaks inside quotes mean that a file cannot be split: one task reads it.
    """
    # Spark takes empty texts for missing ones unless some other text, which no file holds, stands for these
    reader = spark.read.schema(_with_rejected(schema)).options(**CSV_OPTIONS).option("nullValue", "\0")
    return reader.option("multiLine", True).option("columnNameOfCorruptRecord", REJECTED).csv(path)


def read_json_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    reader = spark.read.schema(_with_rejected(schema)).options(**STRICT)
    return reader.option("columnNameOfCorruptRecord", REJECTED).json(path)


def escaped(value: Column) -> Column:
    """A field of tab-separated text."""
    text = F.replace(value.cast("string"), F.lit("\\"), F.lit("\\\\"))
    for raw, code in ESCAPES.items():
        text = F.replace(text, F.lit(raw), F.lit(code))
    return F.coalesce(text, F.lit(MISSING))


def unescaped(field: Column) -> Column:
    """The value of a field of tab-separated text; null for a missing one."""
    # what stands between two doubled backslashes holds only the other escapes
    def plain(piece: Column) -> Column:
        for raw, code in ESCAPES.items():
            piece = F.replace(piece, F.lit(code), F.lit(raw))
        return piece

    return F.when(field != MISSING, F.array_join(F.transform(F.split(field, r"\\\\"), plain), "\\"))


def read_tab_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    lines = spark.read.option("lineSep", "\n").text(path)
    fields = F.split("value", "\t")
    texts = [unescaped(F.get(fields, i)) for i in range(len(schema))]
    typed = [t.try_cast(f.dataType).alias(f.name) for t, f in zip(texts, schema)]
    fits = F.size(fields) == len(schema)
    for text, value in zip(texts, typed):
        fits &= text.isNull() | value.isNotNull()
    return lines.select(*typed, F.when(~fits, F.col("value")).alias(REJECTED))


READERS = {"csv": read_csv_records, "json": read_json_records, "tab": read_tab_records}


def read_deliveries(spark: SparkSession, folders: dict[str, str], schema: StructType) -> DataFrame:
    """All records of the folders, given by format, with ``format`` and ``rejected``."""
    found = None
    for name, path in folders.items():
        records = READERS[name](spark, path, schema).withColumn("format", F.lit(name))
        found = records if found is None else found.unionByName(records)
    return found
