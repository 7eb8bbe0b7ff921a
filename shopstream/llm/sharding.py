"""Shards that all match the corpus mixture: proportional stratified interleaving."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.ranks import running_total
from shopstream.llm.tables import stratum, uniform


def interleave(df: DataFrame, shards: int, source: str = "source", identity: str = "doc_id", seed: int = 17) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (position in the shard, from 0).

    Each source's rows are shuffled by a seeded hash and ranked; a row's fractional rank is its
    rank over the source's size, moved by one seeded offset per source.  Ordered by it, sources
    alternate in proportion to their size, and equal cuts of that order give every shard the
    corpus mixture.  Shard sizes differ by one row at most.

    Rows without a source form one source; repeated rows and ids are placed one by one; an
    empty table gives an empty result.  Columns named ``shard`` or ``slot`` are replaced.
    """
    rows = df.drop("shard", "slot").select(
        F.struct("*").alias("row"),
        stratum(source).alias("stratum"),
        F.col(identity).alias("identity"),
        uniform(seed, identity).alias("shuffle_key"),
    )
    ranked = running_total(rows, ["stratum"], "shuffle_key", ["identity"])
    rank = (F.col("before") + uniform(seed + 1, "stratum")) / F.col("total")
    placed = running_total(
        ranked.withColumn("fraction", rank).drop("before", "total"), [], "fraction", ["stratum", "shuffle_key", "identity"]
    )
    shard = F.expr(f"before * {shards} div total")
    first = F.expr(f"(shard * total + {shards - 1}) div {shards}")
    return placed.withColumn("shard", shard).select(
        "row.*", F.col("shard").cast("int").alias("shard"), (F.col("before") - first).alias("slot")
    )
