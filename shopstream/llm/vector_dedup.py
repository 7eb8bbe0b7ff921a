"""Near-duplicate vectors: cross-polytope hashes find candidates, exact cosines confirm them."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.graph import components
from shopstream.llm.similar import candidate_groups
from shopstream.llm.tables import release_shuffles, rows_listed, stored, uniform
from shopstream.llm.vectors import matrix, shape, usable

#: Keys of one table: the vector's own bucket and its likeliest neighbours.
PROBES = 3
#: Vectors that are compared with each other at once.
BLOCK = 1024
#: Small groups go to one task until they have so many vectors together.
TOGETHER = 1 << 15


def rotated(rows: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Rows after rounds of random sign flips, each followed by a fast Hadamard transform."""
    for flips in signs:
        rows = rows * flips
        half = 1
        while half < rows.shape[1]:
            pairs = rows.reshape(len(rows), -1, 2, half)
            rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(rows), -1)
            half *= 2
    return rows


class CrossPolytopes:
    """Tables of buckets; a bucket joins the nearest axis, with its sign, of ``depth`` rotations."""

    def __init__(self, width: int, depth: int, tables: int, seed: int = 23):
        self.width, self.depth = 1 << max(1, math.ceil(math.log2(width))), depth
        self.signs = np.random.default_rng(seed).choice(np.array([-1, 1], np.float32), (tables, depth, 3, self.width))

    def keys(self, rows: np.ndarray) -> np.ndarray:
        """For every row ``PROBES`` keys of each table, all different.

        A probe takes the second nearest axis in one rotation, first where that was the closest call.
        """
        filled = np.zeros((len(rows), self.width), np.float32)
        filled[:, : rows.shape[1]] = rows
        every, out = np.arange(len(rows)), []
        for table, turns in enumerate(self.signs):
            nearest, second, gap = [], [], []
            for signs in turns:
                turned = rotated(filled, signs)
                length = np.abs(turned)
                axes = []
                for _ in range(2):
                    axis = length.argmax(1)
                    axes.append((axis * 2 + (turned[every, axis] < 0), length[every, axis].copy()))
                    length[every, axis] = -1
                nearest.append(axes[0][0]), second.append(axes[1][0]), gap.append(axes[0][1] - axes[1][1])
            nearest, second = np.stack(nearest, 1), np.stack(second, 1)
            closest = np.argsort(np.stack(gap, 1), 1, kind="stable")
            for probe in range(PROBES):
                codes = nearest.copy()
                if probe:
                    turn = closest[:, min(probe, self.depth) - 1]
                    codes[every, turn] = second[every, turn]
                key = np.full(len(rows), table + 1, np.uint64)
                for code in codes.T:
                    key = (key ^ code.astype(np.uint64)) * np.uint64(0xD6E8FEB86659FD93)
                    key ^= key >> np.uint64(32)
                out.append(key)
        return np.stack(out, 1).view(np.int64)


def tables_for(width: int, depth: int, cosine: float, miss: float = 1e-3, trials: int = 4000) -> int:
    """How many tables let two vectors at the threshold meet in two of them at least, but for ``miss``.

    How often they meet in one is measured on random pairs.
    """
    rng = np.random.default_rng(7)
    a, b = rng.normal(size=(2, trials, width))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(1, keepdims=True) * a
    b *= math.sqrt(1 - cosine**2) / np.maximum(np.linalg.norm(b, axis=1, keepdims=True), 1e-12)
    hashes = CrossPolytopes(width, depth, 4)
    both = [hashes.keys(x).reshape(trials, 4, PROBES) for x in (a, cosine * a + b)]
    share = max(float((both[0][..., None] == both[1][..., None, :]).any((2, 3)).mean()), 0.02)
    tables = 2
    while (1 - share) ** (tables - 1) * (1 - share + tables * share) > miss:
        tables += 1
    return tables


def parts_of(linked: np.ndarray) -> np.ndarray:
    """For every member of a link matrix the first one it is connected to."""
    first = np.arange(len(linked))
    while True:
        lower = np.where(linked, first, len(linked)).min(1, initial=len(linked))
        lower = np.minimum(lower, first)
        lower = lower[lower]
        if (lower == first).all():
            return first
        first = lower


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows of length one; scaled first, so that no square overflows."""
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def linked_in_cells(width: int, cosine: float):
    """Links of every vector within its pairs of blocks, and the first vector it is connected to there."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["pair", "block", "node"], ignore_index=True)
        pair, within, block, node, copies = (rows[c].to_numpy() for c in ("pair", "within", "block", "node", "copies"))
        vectors = unit(matrix(pa.array(rows["vector"]), width))
        links, first = np.zeros(len(rows), np.int64), node.copy()
        starts = np.flatnonzero(np.append(True, np.diff(pair) != 0))
        for start, end in zip(starts, [*starts[1:], len(rows)]):
            own = slice(start, end)
            linked = vectors[own] @ vectors[own].T >= cosine
            np.fill_diagonal(linked, False)
            if not within[start]:
                # each of the two blocks is compared within itself elsewhere
                linked &= block[own, None] != block[None, own]
            links[own] = linked @ copies[own]
            first[own] = node[own][parts_of(linked)]
        return pd.DataFrame({"node": node, "first": first, "links": links})

    return run


def tight_balls(members: DataFrame, width: int, cosine: float, limit: int) -> DataFrame:
    """Add ``ball`` to members (group, node, copies, vector) of groups above ``limit`` vectors.

    Vectors within half the threshold's angle of one centre are all linked with each other, so a
    ball of any size needs no comparisons inside.  Each round takes a ball from what is left of
    every large group, as long as that gets a tenth smaller.
    """
    near = math.sqrt((1 + cosine) / 2) + 1e-9

    def close(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            a, b = (unit(matrix(pa.array(batch[c]), width)) for c in ("vector", "middle"))
            yield batch.assign(ball=batch["centre"].astype("Int64").where((a * b).sum(1) >= near)).drop(columns=["middle", "centre"])

    done, left, before = None, members, None
    while True:
        sizes = left.groupBy("group").agg(F.count("*").alias("n"), F.min("node").alias("centre")).where(F.col("n") > limit)
        sizes = stored(sizes, "large_groups")
        many = sizes.agg(F.sum("n")).first()[0] or 0
        if not many or (before and many > 0.9 * before):
            rest = left.withColumn("ball", F.lit(None).cast("long"))
            return rest if done is None else done.unionByName(rest)
        before = many
        middles = sizes.join(left.select(F.col("node").alias("centre"), F.col("vector").alias("middle")), "centre").drop("n")
        tried = left.join(middles, "group")
        held = stored(tried.mapInPandas(close, left.withColumn("ball", F.lit(None).cast("long")).schema), "balls")
        inside = held.where("ball is not null")
        done = inside if done is None else done.unionByName(inside)
        left = held.where("ball is null").drop("ball").unionByName(left.join(sizes, "group", "left_anti"))


def compared_blocks(members: DataFrame) -> DataFrame:
    """Members once for each ``pair`` of blocks they are compared in, with their own ``block``.

    Any two vectors of a group meet in one pair, unless they are in the same ball.
    """
    owners = members.groupBy("group", "ball").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    owners = stored(owners, "owners")
    a, b = owners.alias("a"), owners.alias("b")
    order = F.coalesce("a.ball", F.lit(-(1 << 63))) <= F.coalesce("b.ball", F.lit(-(1 << 63)))
    apart = F.col("a.ball").isNull() | ~F.col("a.ball").eqNullSafe(F.col("b.ball"))
    met = a.join(b, "group").where(order & apart)
    block = lambda side, at: F.xxhash64("group", f"{side}.ball", F.col(f"{side}.ball").isNull(), at)
    met = met.withColumn("x", F.explode(F.sequence(F.lit(0), F.col("a.blocks") - 1))).withColumn("y", F.explode(F.sequence(F.lit(0), F.col("b.blocks") - 1)))
    met = met.where(~F.col("a.ball").eqNullSafe(F.col("b.ball")) | (F.col("x") <= F.col("y")))
    met = met.select("group", block("a", "x").alias("one"), block("b", "y").alias("two"), (F.greatest("a.blocks", "b.blocks") > 1).alias("large"))
    within = (F.col("one") == F.col("two")).alias("within")
    pairs = met.select("group", "large", within, F.xxhash64("one", "two").alias("pair"), F.explode(F.array_distinct(F.array("one", "two"))).alias("block"))
    owned = owners.withColumn("owner", F.coalesce("ball", F.lit(0))).select("group", "owner", "blocks")
    dealt = members.withColumn("owner", F.coalesce("ball", F.lit(0))).join(owned, ["group", "owner"])
    at = F.floor(uniform(3, "node") * F.col("blocks")).cast("int")
    dealt = dealt.withColumn("block", F.xxhash64("group", "ball", F.col("ball").isNull(), at)).drop("group", "owner", "blocks", "ball")
    return dealt.join(stored(pairs, "block_pairs"), "block")


def find_links(
    df: DataFrame, cosine: float = 0.93, identity: str = "vec_id", label: str = "label", vector: str = "embedding", limit: int = 4 * BLOCK
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to every row.

    Vectors of the same label are linked if their cosine, in double precision, is at least
    ``cosine``.  ``n_links`` counts the other rows linked directly, ``component_id`` is the smallest
    id reachable over links, and ``kept`` marks its row.  Equal vectors are compared once.
    Candidates share buckets in two hash tables; a pair right at the threshold is missed once in a
    thousand times, closer ones more rarely.

    Rows without a label or a vector, and vectors that are zero or have a null or non-finite
    component, are linked with nothing.  Shorter vectors are filled up with zeros.  Ids may repeat
    or be null.  Columns named like the added ones are replaced.
    """
    release_shuffles(df.sparkSession)
    rows = df.drop("n_links", "component_id", "kept")
    valid = usable(vector) & F.exists(vector, lambda x: x != 0) & F.col(label).isNotNull()
    node = F.when(valid, F.xxhash64(label, vector))
    filled = rows.select(node.alias("node"), F.col(identity).alias("identity"), F.col(label).alias("label"), F.col(vector).alias("vector")).where("node is not null")
    width, _ = shape(filled, "vector")
    # so many buckets that strangers seldom share one
    depth = max(2, math.ceil(math.log(max(4 * filled.count(), 2)) / math.log(2 * max(width, 2))))
    tables = tables_for(width, depth, cosine)

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = CrossPolytopes(width, depth, tables)
        for batch in batches:
            keys = hashes.keys(unit(matrix(batch["vector"], width))) ^ batch["kind"].to_numpy(zero_copy_only=False)[:, None]
            lists = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, keys.shape[1], np.int32), pa.array(keys.ravel()))
            yield pa.RecordBatch.from_arrays([batch["node"], lists], ["node", "bands"])

    first = stored(filled.groupBy("node").agg(F.min("identity").alias("identity"), F.count("*").alias("copies")), "vectors")
    keyed = filled.select("node", F.xxhash64("label").alias("kind"), "vector").mapInArrow(signed, "node long, bands array<long>")
    groups = stored(candidate_groups(stored(keyed, "vector_keys").dropDuplicates(["node"])), "vector_candidates")
    place = F.xxhash64("node", "identity").alias("place")
    wanted = stored(first.join(groups, "node").select(place, "node", "copies", "group"), "vectors_compared")
    members = rows_listed(filled.select(place, "vector"), wanted, "place").select("group", "node", "copies", "vector")
    members = stored(members.dropDuplicates(["node"]), "vector_members")
    members = tight_balls(members, width, cosine, limit)

    dealt = compared_blocks(members)
    cells = wanted.count() // TOGETHER + 1
    cell = F.when(F.col("large"), -1 - F.pmod("pair", F.lit(1 << 40))).otherwise(F.pmod(F.xxhash64("group"), F.lit(max(cells, 64))))
    found = dealt.withColumn("cell", cell).groupBy("cell").applyInPandas(linked_in_cells(width, cosine), "node long, first long, links long")
    found = stored(found, "vector_links")
    balls = members.where("ball is not null").groupBy("ball").agg(F.sum("copies").alias("held"))
    inside = members.join(balls, "ball").select("node", F.col("ball").alias("first"), (F.col("held") - F.col("copies")).alias("links"))
    found = stored(found.unionByName(inside), "vector_links")

    parts = components(found.where("node != first").select(F.col("node").alias("a"), F.col("first").alias("b")))
    first = first.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(parts, "node", "left")
    first = stored(first.withColumn("component", F.coalesce("component", "node")), "vector_components")
    heads = first.groupBy("component").agg(F.min("identity").alias("~head"))
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    heads = first.join(heads, "component").select(F.col("node").alias("~node"), "~head", n_links.alias("~links"))
    result = rows.withColumn("~node", node).join(heads, "~node", "left")
    result = result.withColumn("n_links", F.coalesce("~links", F.lit(0))).withColumn(
        "component_id", F.when(F.col("~node").isNull(), F.col(identity)).otherwise(F.col("~head"))
    )
    return result.withColumn("kept", F.col(identity).eqNullSafe(F.col("component_id"))).drop("~node", "~head", "~links")
