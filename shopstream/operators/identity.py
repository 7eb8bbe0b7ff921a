"""Which devices, accounts and phone numbers belong together, directly or through others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.sources.json_feeds import whole_value
from shopstream.workspace import job_folder


def _texts(body: str, fields: list[str]) -> list[Column]:
    """Fields of a JSON object that are non-empty strings; numbers and other values are null."""
    parsed = whole_value(F.col(body), f"struct<{','.join(f'{f}:variant' for f in fields)}>")
    texts = [F.when(F.schema_of_variant(parsed[f]) == "STRING", F.try_variant_get(parsed[f], "$", "string")) for f in fields]
    return [F.when(t != "", t) for t in texts]


def identity_links(logs: DataFrame, orders: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of identifiers written ``kind:id``; one whose partner is missing is paired with itself.

    App logs link a device to an account, orders an account to the consignee's phone.  Phones are
    compared by their digits, of which there must be 11.
    """
    device, account = _texts("body", ["mid", "uid"])
    buyer, phone = _texts("payload", ["userId", "consigneeTel"])
    digits = F.regexp_replace(phone, "[^0-9]", "")
    named = lambda kind, c: F.concat(F.lit(f"{kind}:"), c)
    pairs = logs.select(named("device", device).alias("a"), named("account", account).alias("b")).union(
        orders.select(named("account", buyer), named("phone", F.when(F.length(digits) == 11, digits)))
    )
    return pairs.select(F.coalesce("a", "b").alias("a"), F.coalesce("b", "a").alias("b")).where("a is not null").distinct()


def linked_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that a chain of links joins it to, for every node in ``links``.

    Every node points to a smaller one.  In each round, whatever a node is linked to is hung under the
    smallest of them, once for its larger and once for its smaller neighbours, which shortens long
    chains quickly.  Only minima are gathered per node, so one with very many links needs no
    memory.  Each round is stored, so a lost executor costs one round at most.
    """
    spark = links.sparkSession
    folder = job_folder(spark, "linked_groups")

    def stored(edges: DataFrame, step: int) -> DataFrame:
        edges.write.parquet(f"{folder}/{step}")
        return spark.read.schema(edges.schema).parquet(f"{folder}/{step}")

    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("up")).distinct(), 0)
    before, step = None, 0
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "up").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before, step = state, step + 1
        around = edges.union(edges.select("up", "node"))
        lowest = around.groupBy("node").agg(F.min("up").alias("low")).select("node", F.least("node", "low").alias("low"))
        larger = edges.select(F.col("up").alias("node"), F.col("node").alias("other")).join(lowest, "node")
        larger = larger.select(F.col("other").alias("node"), F.col("low").alias("up")).distinct()
        lowest = larger.groupBy("node").agg(F.min("up").alias("low"))
        smaller = larger.join(lowest, "node").where("up <> low").select(F.col("up").alias("node"), F.col("low").alias("up"))
        edges = stored(smaller.union(lowest).distinct(), step)
    return nodes.join(edges, "node", "left").select("node", F.coalesce("up", "node").alias("root"))


def identity_map(groups: DataFrame) -> DataFrame:
    """``kind``, ``id``, and the name and size of the group, one row per identifier."""
    sizes = groups.groupBy("root").agg(F.count("*").alias("group_size"))
    kind = F.substring_index("node", ":", 1)
    identifier = F.expr("substring(node, locate(':', node) + 1)")
    return groups.join(sizes, "root").select(kind.alias("kind"), identifier.alias("id"), F.col("root").alias("group_id"), "group_size")
