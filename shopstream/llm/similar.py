"""Groups of similar texts: banded signatures find candidates, whole shingle sets confirm them."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.llm.graph import components
from shopstream.llm.tables import remove_tables, stored, uniform

#: Most texts, and about the most bytes, that one task compares at once.
GROUP_TEXTS, GROUP_BYTES = 4096, 16 << 20
#: Best-linked texts of a part of a very large group that stand for it in the next round.
DELEGATES = 64
CHUNK = 4096
#: Bits of a sketch's value that hold the turn.
TURN_BITS = 10
#: About the most band keys that one task matches at once.
SLICE_KEYS = 2_000_000


def bands_for(threshold: float, rows: int, miss: float = 2e-4) -> int:
    """The even number of bands with which a pair at the threshold shares at least two, but for ``miss``."""
    share, bands = threshold**rows, 2
    while (1 - share) ** (bands - 1) * (1 - share + bands * share) > miss:
        bands += 2
    return bands


class Permutations:
    """Seeded permutations of the 32-bit numbers, applied to shingle hashes."""

    def __init__(self, count: int, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.scale = (rng.integers(0, 1 << 31, (count, 1), np.uint32) << 1) | 1
        self.shift = rng.integers(0, 1 << 32, (count, 1), np.uint32)

    def extremes(self, hashes: np.ndarray, both: bool) -> np.ndarray:
        """The smallest hash under each permutation; with ``both``, then the largest ones too."""
        low = high = None
        for at in range(0, len(hashes), CHUNK):
            moved = hashes[at : at + CHUNK] * self.scale
            moved += self.shift
            least = moved.min(1)
            low = least if low is None else np.minimum(low, least)
            if both:
                most = moved.max(1)
                high = most if high is None else np.maximum(high, most)
        return np.concatenate([low, high]) if both else low

    def smallest(self, hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Of many sets at once, the smallest hash under each permutation: a row per set.

        ``hashes`` holds the sets one after the other and ``counts`` their sizes, none of them 0.
        """
        ends = np.cumsum(counts)
        starts = ends - counts
        low = np.full((len(counts), len(self.scale)), np.iinfo(np.uint32).max, np.uint32)
        for at in range(0, len(hashes), CHUNK):
            moved = hashes[at : at + CHUNK] * self.scale
            moved += self.shift
            a, b = np.searchsorted(ends, at, "right"), np.searchsorted(starts, at + CHUNK)
            least = np.minimum.reduceat(moved, np.maximum(starts[a:b] - at, 0), axis=1)
            low[a:b] = np.minimum(low[a:b], least.T)
        return low


def sketches(hashes: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """``size`` values for each of many sets; two sets agree on each value as often as on an element.

    ``hashes`` holds the sets' 64-bit hashes one after the other and ``counts`` their sizes, none
    of them 0.  Every turn deals a set's elements to random places, where the smallest hash of the
    earliest turn stays.  A set with all places taken is done, so a long one needs few turns; from
    turn ``size`` on, all elements go to one place after the other.
    """
    scale = np.random.default_rng(1).integers(0, 1 << 63, 2 * size, np.uint64) * np.uint64(2) + np.uint64(1)
    free = np.uint32(np.iinfo(np.uint32).max)
    out = np.full((len(counts), size), free)
    sets = np.arange(len(counts))
    for turn in range(2 * size):
        place = hashes * scale[turn]
        place >>= np.uint64(32)
        if turn < size:
            place *= np.uint64(size)
        value = place.astype(np.uint32)
        value >>= np.uint32(TURN_BITS)
        value |= np.uint32(turn << (32 - TURN_BITS))
        place >>= np.uint64(32)
        place = place.view(np.int64)
        place += np.repeat(sets * size + max(turn - size, 0), counts)
        np.minimum.at(out.reshape(-1), place, value)
        going = (out[sets] == free).any(1)
        if not going.any():
            break
        hashes, sets, counts = hashes[np.repeat(going, counts)], sets[going], counts[going]
    return out


def band_keys(values: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key per band of ``rows`` signature values, different for every band.

    ``values`` is one signature or an array with a signature in every row.
    """
    bands = values.reshape(*values.shape[:-1], values.shape[-1] // rows, rows)
    keys = np.arange(1, bands.shape[-2] + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for i in range(rows):
        keys = (keys ^ bands[..., i]) * np.uint64(0xD6E8FEB86659FD93)
        keys ^= keys >> np.uint64(32)
    return keys.view(np.int64)


def candidate_groups(signed: DataFrame, passes: int = 1) -> DataFrame:
    """``node`` and ``group`` for texts that share bands, from distinct (node, bands) rows.

    In each band's bucket every text is linked to the smallest one only, and a link counts if
    two bands agree on it, so chance meetings do not chain groups together.

    With several ``passes``, each takes its share of every text's bands and stores the links it
    finds.  The groups are the same, but only one share of the bands is on disk at a time.
    """

    def links(bands: Column) -> DataFrame:
        rows = signed.select("node", F.explode(bands).alias("band"))
        # in node order, a bucket's smallest text comes first: one shuffle and one sort find it
        so_far = Window.partitionBy("band").orderBy("node").rowsBetween(Window.unboundedPreceding, 0)
        led = rows.withColumn("leader", F.first("node").over(so_far)).where("node != leader")
        return led.groupBy("node", "leader").count()

    parts = []
    if passes == 1:
        met = links(F.col("bands"))
    else:
        width = F.ceil(F.size("bands") / passes).cast("int")
        shares = [F.slice("bands", width * i + 1, width) for i in range(passes)]
        parts = [stored(links(share), "band_links") for share in shares]
        met = reduce(DataFrame.union, parts).groupBy("node", "leader").agg(F.sum("count").alias("count"))
    grouped = linked_groups(met.where("count > 1").select(F.col("node").alias("a"), F.col("leader").alias("b")))
    remove_tables(*parts)
    return grouped


def linked_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``group`` of all texts with links (a, b)."""
    grouped = components(links).select("node", F.col("component").alias("group"))
    return grouped.union(grouped.select("group", "group").distinct())


def in_slices(hashes: np.ndarray, slices: int, columns: dict[str, np.ndarray]) -> dict[str, pa.Array]:
    """The columns as arrays, one row for each slice of the hashes' range that has any."""
    part = (hashes >> np.uint64(32)) * np.uint64(slices) >> np.uint64(32)
    order = np.argsort(part.astype(np.min_scalar_type(slices)), kind="stable")
    part = part[order].astype(np.int32)
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    ends = pa.array(np.append(starts, len(part)), pa.int32())
    return {"slice": pa.array(part[starts])} | {n: pa.ListArray.from_arrays(ends, pa.array(c[order])) for n, c in columns.items()}


def sliced(keys: np.ndarray, nodes: np.ndarray, slices: int) -> pa.RecordBatch:
    """Band keys (a row per node) and their nodes as arrays, one row for each slice of the key range."""
    hashes = keys.view(np.uint64).ravel()
    # within a slice, 32 bits tell keys apart: two bands must agree by chance to make a false candidate
    columns = {"bands": hashes.astype(np.uint32).view(np.int32), "nodes": np.repeat(nodes, keys.shape[1])}
    return pa.RecordBatch.from_pydict(in_slices(hashes, slices, columns))


def slice_links(slices: int):
    """For each band key of a slice, every other node with the smallest one, dealt to slices again."""

    def run(rows: pa.Table) -> pa.Table:
        bands, nodes = (pc.list_flatten(rows[c]).to_numpy() for c in ("bands", "nodes"))
        order = np.argsort(bands)
        bands, nodes = bands[order], nodes[order]
        same = bands[1:] == bands[:-1]
        shared = np.append(same, False) | np.append(False, same)
        bands, nodes = bands[shared], nodes[shared]
        order = np.lexsort((nodes, bands))
        bands, nodes = bands[order], nodes[order]
        starts = np.flatnonzero(np.diff(bands, prepend=bands[:1] ^ 1))
        leaders = np.repeat(nodes[starts], np.diff(np.append(starts, len(bands))))
        # a node may come several times, and counts once a band
        new = (nodes != leaders) & (np.diff(nodes, prepend=nodes[:1]) != 0)
        nodes, leaders = nodes[new], leaders[new]
        return pa.table(in_slices(nodes.view(np.uint64), slices, {"nodes": nodes, "leaders": leaders}))

    return run


def agreed_links(rows: pa.Table) -> pa.Table:
    """The links of a slice that come from at least two bands, as ``a`` and ``b``."""
    nodes, leaders = (pc.list_flatten(rows[c]).to_numpy() for c in ("nodes", "leaders"))
    order = np.lexsort((leaders, nodes))
    nodes, leaders = nodes[order], leaders[order]
    again = np.flatnonzero((nodes[1:] == nodes[:-1]) & (leaders[1:] == leaders[:-1]))
    return pa.table({"a": nodes[again], "b": leaders[again]})


def sliced_groups(dealt: DataFrame, slices: int) -> DataFrame:
    """The same groups as ``candidate_groups``, from the rows of ``sliced``; nodes may repeat.

    Arrays of keys take less room in a shuffle than a row for each, and are matched faster.
    """
    links = dealt.groupBy("slice").applyInArrow(slice_links(slices), "slice int, nodes array<long>, leaders array<long>")
    return linked_groups(links.groupBy("slice").applyInArrow(agreed_links, "a long, b long"))


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two of the sets have in common."""
    sizes = [len(s) for s in sets]
    values, at, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = times > 1
    column = (np.cumsum(common) - 1)[at]
    row = np.repeat(np.arange(len(sets)), sizes)
    row, column = row[common[at]], column[common[at]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    out = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(common.sum()), CHUNK):
        a, b = np.searchsorted(column, (start, start + CHUNK))
        width = int(column[b - 1]) - start + 1
        block = np.zeros((len(sets), width), np.float32)
        block[row[a:b], column[a:b] - start] = 1
        out += block @ block.T
    return out


def linked_parts(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """For each set the first one it is connected to, and its number of links.

    Two sets are linked if 100 times their intersection is at least ``percent`` times their union.
    """
    sizes = np.array([len(s) for s in sets], np.float32)
    shared = shared_counts(sets)
    linked = (100 + percent) * shared >= percent * (sizes[:, None] + sizes[None, :])
    np.fill_diagonal(linked, True)
    first = np.arange(len(sets))
    while True:
        lower = np.array([first[row].min() for row in linked])
        lower = lower[lower]
        if (lower == first).all():
            return first, linked.sum(1)
        first = lower


def ranked(first: np.ndarray, links: np.ndarray) -> np.ndarray:
    """Every member's place within its connected part, the best-linked ones in front."""
    order = np.lexsort((-links, first))
    starts = np.flatnonzero(np.diff(first[order], prepend=-1))
    rank = np.empty(len(first), np.int64)
    rank[order] = np.arange(len(first)) - np.repeat(starts, np.diff(np.append(starts, len(first))))
    return rank


def confirm(shingles: Callable[[str], np.ndarray], percent: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates(["group", "part", "node"]).sort_values(["group", "part", "node"])
        group, part, node = (rows[c].to_numpy() for c in ("group", "part", "node"))
        bodies = rows["body"].tolist()
        # a cell holds thousands of small groups, so each costs a few array operations and no frame
        starts = np.flatnonzero(np.diff(group, prepend=group[0] - 1) | np.diff(part, prepend=part[0])).tolist()
        firsts, ranks = np.empty(len(rows), np.int64), np.zeros(len(rows), np.int64)
        for start, end in zip(starts, [*starts[1:], len(rows)]):
            sets = [shingles(t) for t in bodies[start:end]]
            if len(sets) == 2:
                total = len(sets[0]) + len(sets[1])
                both = np.sort(np.concatenate(sets))
                shared = np.count_nonzero(both[1:] == both[:-1])
                linked = (100 + percent) * shared >= percent * total
                first, rank = np.array([0, 0 if linked else 1]), np.array([0, 1 if linked else 0])
            else:
                first, links = linked_parts(sets, percent)
                rank = ranked(first, links)
            firsts[start:end], ranks[start:end] = node[start:end][first], rank
        return pd.DataFrame({"group": group, "node": node, "first": firsts, "rank": ranks})

    return run


def blocks_needed(share: float = 1.0) -> Column:
    """How many tasks' worth ``texts`` and ``bytes`` make, if one holds this share of the usual bounds."""
    return F.greatest(F.ceil(F.col("texts") / (share * GROUP_TEXTS)), F.ceil(F.col("bytes") / (share * GROUP_BYTES)), F.lit(1)).cast("int")


def text_sizes() -> list[Column]:
    return [F.count("*").alias("texts"), F.sum(F.octet_length("body")).alias("bytes")]


def block_pairs(members: DataFrame, known: DataFrame) -> DataFrame:
    """Members (group, node, body) once for each ``cell`` they are compared in.

    Any two texts of a group share a cell, unless ``known`` (node, component) has them in one
    large component already.  Such a component has blocks of its own, which never meet each
    other; the group's other texts share blocks.  A cell holds two blocks.
    """
    members = members.join(known, "node", "left").withColumn("component", F.coalesce("component", "node"))
    held = members.groupBy("group", "component").agg(*text_sizes())
    held = held.withColumn("alone", blocks_needed(1 / 4) > 1).withColumn("owner", F.when(F.col("alone"), F.col("component")).otherwise(0))
    held = stored(held, "held")
    shares = held.groupBy("group", "alone", "owner").agg(F.sum("texts").alias("texts"), F.sum("bytes").alias("bytes"))
    shares = stored(shares.select("group", "alone", "owner", blocks_needed(1 / 2).alias("blocks")), "shares")

    block = F.xxhash64("group", "alone", "owner", "at").alias("block")
    every = shares.withColumn("at", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select("group", "alone", "owner", block)
    met = every.alias("a").join(every.alias("b"), "group").where("a.block <= b.block and not (a.alone and b.alone and a.owner = b.owner)")
    cells = met.select(F.xxhash64("a.block", "b.block").alias("cell"), F.explode(F.array_distinct(F.array("a.block", "b.block"))).alias("block"))

    placed = held.drop("texts", "bytes").join(shares, ["group", "alone", "owner"])
    at = F.floor(uniform(-1, "node") * F.col("blocks")).cast("int")
    dealt = members.join(placed, ["group", "component"]).withColumn("at", at).select("group", "node", "body", block)
    return dealt.join(stored(cells, "cells"), "block").select("cell", "group", F.lit(0).alias("part"), "node", "body")


def confirmed_components(members: DataFrame, shingles: Callable[[str], np.ndarray], percent: int) -> DataFrame:
    """``node`` and ``component`` from candidate members (group, node, body), by exact similarity.

    A task compares all texts of a group with each other.  Groups above ``GROUP_TEXTS`` texts or
    ``GROUP_BYTES`` are dealt into parts at random; then the best-linked texts of every connected
    part meet in the next round, with new parts, until they fit one part or no longer get fewer.
    That joins most near copies at a cost that grows with a group's size, not its square.  At
    last all texts of such a group that are not yet in one component meet, block against block.
    """

    def confirmed(dealt: DataFrame) -> DataFrame:
        return stored(dealt.groupBy("cell").applyInPandas(confirm(shingles, percent), "group long, node long, first long, rank long"), "confirmed")

    def components_of(found: list[DataFrame]) -> DataFrame:
        links = [f.where("node != first").select(F.col("node").alias("a"), F.col("first").alias("b")) for f in found]
        return components(reduce(DataFrame.union, links))

    rounds, before, divided = [], None, None
    members = every = stored(members, "members")
    while True:
        sizes = members.groupBy("group").agg(*text_sizes())
        sizes = stored(sizes.select("group", blocks_needed().alias("parts"), "texts", "bytes"), "groups")
        total, large = sizes.agg(F.sum("bytes"), F.sum(F.when(F.col("parts") > 1, F.col("texts")))).first()
        cells = (total or 0) // (GROUP_BYTES // 8) + 1
        part = F.floor(uniform(len(rounds), "node") * F.col("parts")).cast("int")
        cell = F.when(F.col("parts") == 1, F.pmod(F.xxhash64("group"), F.lit(cells))).otherwise(-1 - F.pmod(F.xxhash64("group", "part"), F.lit(1 << 40)))
        dealt = members.join(sizes.select("group", "parts"), "group").withColumn("part", part).withColumn("cell", cell)
        found = confirmed(dealt)
        rounds.append(found)
        split = sizes.where("parts > 1").select("group")
        divided = split if divided is None else divided
        if not large or (before and large > 0.9 * before):
            break
        before = large
        delegates = found.where(F.col("rank") < DELEGATES).join(split, "group", "left_semi")
        members = stored(members.join(delegates.select("node"), "node", "left_semi"), "members")
    known = components_of(rounds)
    if before is None:
        return known
    rounds.append(confirmed(block_pairs(every.join(divided, "group", "left_semi"), known)))
    return components_of(rounds)
