"""Connected components of a link table: distributed union-find."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) from links with columns ``a`` and ``b``.

    Each round first hangs the larger neighbours of every node under its smallest one, then does
    the same for the smaller ones, which halves the distance to the root again and again.  It
    ends when no link changes.  Only minima are gathered per node, so a hub with any number of
    links needs no memory, and each round is a stored table.  The smallest nodes themselves and
    nodes without links are not listed.
    """
    ends = F.greatest("a", "b").alias("node"), F.least("a", "b").alias("under")
    edges = stored(links.where("a != b").select(*ends).distinct(), "components")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "under").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return edges.withColumnRenamed("under", "component")
        seen = state
        both = edges.union(edges.select("under", "node"))
        lowest = both.groupBy("node").agg(F.min("under").alias("low")).select("node", F.least("node", "low").alias("low"))
        hung = both.join(lowest, "node").where("under > node").select(F.col("under").alias("node"), F.col("low").alias("under")).distinct()
        lowest = hung.groupBy("node").agg(F.min("under").alias("low"))
        apart = hung.join(lowest, "node").where("under != low").select(F.col("under").alias("node"), F.col("low").alias("under"))
        edges = stored(apart.union(lowest).distinct(), "components")
