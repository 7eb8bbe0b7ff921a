"""Hard negatives: rows of another label that score just below an anchor's best rows of its own.

Vectors lie in blocks along a Hilbert curve, one Parquet row each, with the least and greatest
value of every dimension.  From these boxes alone follows between which bounds an anchor's scores
in a block lie, and so which blocks it has to read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.llm.tables import release_shuffles, stored
from shopstream.llm.vectors import hilbert_keys, matrix, packed, products, shape, unpacked, usable, whole

#: Vectors in a block, blocks whose anchors make a page, and blocks that one task reads at most.
BLOCK, PAGE, READ = 512, 200, 128
#: Boxes that one task compares with a page.
BOXES = 4096
#: Anchors scored at once.
CHUNK = 2048
UNBOUNDED = 1 << 62

BLOCKS = "low binary, high binary, ids binary, kinds binary, marks binary, vectors binary"
WINDOWS = "anchor long, kind long, vector binary, window long, low long, high long"


def hilbert_blocks(df: DataFrame, scale: int) -> DataFrame:
    """Stored blocks of the vectors in ``df`` (id, kind, mark, vector), numbered from 0 by ``block``."""
    width, spread = shape(df, "vector")

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch["vector"], width)
            added = [pa.array(packed(whole(rows, scale)), pa.binary()), pa.array(hilbert_keys(rows, spread, 2), pa.binary())]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["kind"], batch["mark"], *added], ["id", "kind", "mark", "cells", "place"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                rows = unpacked(part["cells"].to_pylist(), np.int32, width)
                ids, kinds, marks = (part[c].to_numpy(zero_copy_only=False) for c in ("id", "kind", "mark"))
                row = [rows.min(0), rows.max(0), ids, kinds, marks, rows]
                yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in row], [c.split()[0] for c in BLOCKS.split(", ")])

    keyed = df.mapInArrow(placed, "id long, kind long, mark boolean, cells binary, place binary")
    ordered = keyed.repartitionByRange("place", "id").sortWithinPartitions("place", "id")
    blocks = stored(ordered.mapInArrow(cut, BLOCKS).withColumn("made", F.monotonically_increasing_id()), "vector_blocks")
    # one row for each task that wrote blocks
    tasks = blocks.groupBy(F.shiftright("made", 33).alias("task")).agg(F.count("*").alias("n"))
    tasks = tasks.withColumn("before", F.sum("n").over(Window.orderBy("task")) - F.col("n")).drop("n")
    number = F.col("before") + F.col("made").bitwiseAND(F.lit((1 << 33) - 1))
    return blocks.withColumn("task", F.shiftright("made", 33)).join(F.broadcast(tasks), "task").withColumn("block", number).drop("task", "made", "before")


def anchor_windows(blocks: DataFrame, width: int, count: int) -> DataFrame:
    """Marked rows, each with a window of scores that holds its ``count`` best rows of the same kind.

    The window's lower end is what the anchor's own block offers already.
    """

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in batch.itertuples():
                ids, kinds = unpacked([block.ids], np.int64), unpacked([block.kinds], np.int64)
                rows, at = unpacked([block.vectors], np.int32, width), np.flatnonzero(unpacked([block.marks], bool))
                scores = products(rows[at], rows).astype(np.float64)
                scores[(kinds[at, None] != kinds) | (ids[at, None] == ids)] = -np.inf
                low = np.sort(scores, 1)[:, -count] if len(ids) >= count else np.full(len(at), -np.inf)
                low = np.maximum(low, -UNBOUNDED).astype(np.int64)
                yield pd.DataFrame(
                    {"anchor": ids[at], "kind": kinds[at], "vector": packed(rows[at]), "window": ids[at], "low": low, "high": UNBOUNDED, "page": block.block // PAGE}
                )

    return blocks.select("block", "ids", "kinds", "marks", "vectors").mapInPandas(found, f"{WINDOWS}, page long")


def score_bounds(rows: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest product that each row can have with a vector in each box."""
    up, down = np.maximum(rows, 0), np.minimum(rows, 0)
    times = lambda a, b: products(a, b).astype(np.float64)
    return times(up, low) + times(down, high), times(up, high) + times(down, low)


def first_of(window: np.ndarray, score: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of every window's ``count`` best entries; copies of an entry count once."""
    order = np.lexsort((ids, -score, window))
    window, score, ids = window[order], score[order], ids[order]
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(window) != 0) | (np.diff(score) != 0) | (np.diff(ids) != 0)
    order, window = order[new], window[new]
    starts = np.flatnonzero(np.diff(window, prepend=-1))
    rank = np.arange(len(window)) - np.repeat(starts, np.diff(np.append(starts, len(window))))
    return order[rank < count]


def needed_blocks(width: int):
    """Which blocks a page's windows can have scores in."""

    def run(windows: pd.DataFrame, boxes: pd.DataFrame) -> pd.DataFrame:
        needed = np.zeros(len(boxes), bool)
        if len(windows) and len(boxes):
            low, high = (unpacked(boxes[c], np.int32, width) for c in ("low", "high"))
            for at in range(0, len(windows), CHUNK):
                part = windows.iloc[at : at + CHUNK]
                least, most = score_bounds(unpacked(part["vector"], np.int32, width), low, high)
                needed |= ((most >= part["low"].to_numpy()[:, None]) & (least <= part["high"].to_numpy()[:, None])).any(0)
        page = windows["page"].iloc[0] if len(windows) else 0
        return pd.DataFrame({"page": page, "block": boxes["block"][needed]})

    return run


def best_in_windows(width: int, count: int, same: bool):
    """Of the blocks read, each window's ``count`` highest scores within its bounds.

    Blocks that promise most come first.  Once a window is full, its worst entry is its new lower
    bound, and anchors that a block's box can no longer serve leave it out.
    """

    def search(windows: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
        anchors = windows["anchor"].to_numpy()
        starts = np.flatnonzero(np.append(True, np.diff(anchors) != 0))
        many = np.diff(np.append(starts, len(windows)))
        rows, kinds, own = unpacked(windows["vector"].iloc[starts], np.int32, width), windows["kind"].to_numpy()[starts], anchors[starts]
        low, high = windows["low"].to_numpy().copy(), windows["high"].to_numpy()
        tops = np.maximum.reduceat(high, starts)
        least, most = score_bounds(rows, *(unpacked(blocks[c], np.int32, width) for c in ("low", "high")))
        kept = [np.empty(0, np.int64)] * 3
        for b in np.argsort(-most.max(0), kind="stable"):
            bottoms = np.minimum.reduceat(low, starts)
            reading = np.flatnonzero((most[:, b] >= bottoms) & (least[:, b] <= tops))
            if not len(reading):
                continue
            block = blocks.iloc[b]
            ids, others = unpacked([block["ids"]], np.int64), unpacked([block["kinds"]], np.int64)
            scores = products(rows[reading], unpacked([block["vectors"]], np.int32, width))
            # bounds beyond what the scores' type holds exactly are beyond all scores too
            limit = (1 << 24) if scores.dtype == np.float32 else UNBOUNDED
            ends = (np.clip(x[reading], -limit, limit).astype(scores.dtype)[:, None] for x in (bottoms, tops))
            a, c = np.nonzero((scores >= next(ends)) & (scores <= next(ends)))
            score, a = scores[a, c].astype(np.int64), reading[a]
            fits = ((kinds[a] == others[c]) == same) & (ids[c] != own[a])
            a, c, score = a[fits], c[fits], score[fits]
            # an anchor's score may fall into several of its windows
            times = many[a]
            window = np.repeat(starts[a] - np.cumsum(times) + times, times) + np.arange(times.sum())
            score, found = np.repeat(score, times), np.repeat(ids[c], times)
            fits = (score >= low[window]) & (score <= high[window])
            kept = [np.append(old, new[fits]) for old, new in zip(kept, (window, score, found))]
            best = first_of(*kept, count)
            kept = [x[best] for x in kept]
            full = np.flatnonzero(np.bincount(kept[0], minlength=len(low)) == count)
            worst = np.full(len(low), UNBOUNDED)
            np.minimum.at(worst, kept[0], kept[1])
            low[full] = worst[full]
        window, score, found = kept
        return pd.DataFrame({"anchor": anchors[window], "window": windows["window"].to_numpy()[window], "id": found, "score": score})

    def run(windows: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
        if blocks.empty or windows.empty:
            return pd.DataFrame({"anchor": [], "window": [], "id": [], "score": []}, dtype=np.int64)
        windows = windows.sort_values(["anchor", "window"], ignore_index=True)
        parts = [p for _, p in windows.groupby(windows["anchor"].rank(method="dense").astype(int) // CHUNK)]
        return pd.concat([search(p.reset_index(drop=True), blocks) for p in parts])

    return run


def read_windows(windows: DataFrame, blocks: DataFrame, sizes: tuple[int, int], count: int, same: bool) -> DataFrame:
    """Each window's best entries: ``anchor``, ``window``, ``id``, ``score`` and ``rank`` from 1."""
    total, width = sizes
    pages = -(-total // PAGE)
    tasks = int(windows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slices = min(total, max(-(-total // READ), -(-tasks // pages)))

    def met(left: DataFrame, right: DataFrame, parts: int, run: Callable, schema: str) -> DataFrame:
        spread = left.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
        return spread.groupBy("page", "slice").cogroup(right.groupBy("page", "slice")).applyInPandas(run, schema)

    boxes = blocks.select("block", "low", "high", F.floor(F.col("block") / BOXES).cast("int").alias("slice"))
    boxes = boxes.withColumn("page", F.explode(F.sequence(F.lit(0), F.lit(pages - 1)).cast("array<long>")))
    needed = stored(met(windows, boxes, -(-total // BOXES), needed_blocks(width), "page long, block long"), "blocks_to_read")
    read = needed.join(blocks.drop("marks"), "block").withColumn("slice", F.pmod("block", F.lit(slices)).cast("int"))
    found = met(windows, read, slices, best_in_windows(width, count, same), "anchor long, window long, id long, score long")
    best = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)


def mine(
    df: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
    scale: int = 256,
    identity: str = "vec_id",
    label: str = "label",
    vector: str = "embedding",
) -> DataFrame:
    """For every anchor and each of its best positives, the best negatives within a window of scores.

    A score is the inner product of two vectors whose components are multiplied by ``scale`` and
    rounded down.  An anchor's positives are the ``positives`` highest-scoring other rows of its
    label.  A negative has another label and scores at least ``percent[0]`` and at most
    ``percent[1]`` hundredths of the positive.  Ties go to the smaller id.  Returns ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows without an id, a label or a vector, and vectors with a null or non-finite component, take
    no part.  Shorter vectors are filled up with zeros; repeated rows count once; other columns are
    ignored.  An empty table gives an empty result.
    """
    release_shuffles(df.sparkSession)
    rows = df.select(
        F.col(identity).cast("long").alias("id"),
        F.when(F.col(label).isNotNull(), F.xxhash64(label)).alias("kind"),
        F.coalesce(anchors, F.lit(False)).alias("mark"),
        F.col(vector).alias("vector"),
    ).where(usable("vector") & F.col("id").isNotNull() & F.col("kind").isNotNull())
    blocks = hilbert_blocks(rows, scale)
    total, bytes_each = blocks.agg(F.count("*"), F.max(F.octet_length("low"))).first()
    sizes = max(total, 1), (bytes_each or 4) // 4
    seeds = stored(anchor_windows(blocks, sizes[1], positives), "anchors")
    near = stored(read_windows(seeds, blocks, sizes, positives, same=True), "positives")

    score = F.col("score")
    windows = seeds.drop("window", "low", "high").distinct().join(near, "anchor").select(
        "anchor", "kind", "vector", F.col("id").alias("window"),
        F.ceil(score * percent[0] / 100).alias("low"), F.floor(score * percent[1] / 100).alias("high"), "page",
    )
    hard = read_windows(stored(windows.where("low <= high"), "windows"), blocks, sizes, negatives, same=False)
    positive = near.select("anchor", F.col("id").alias("window"), score.alias("positive_score"))
    return hard.join(positive, ["anchor", "window"]).select(
        F.col("anchor").alias("anchor_id"),
        F.col("window").alias("positive_id"),
        F.col("rank").cast("int").alias("rank"),
        F.col("id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
