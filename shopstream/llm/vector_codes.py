"""Vectors as short codes: each part of a vector becomes the index of its nearest codebook entry.

Parts lie in flat blocks along a Hilbert curve, one Parquet row each, with the least and greatest
value of every dimension and the sums of all.  The distances between a codebook's entries and such
a box leave a short list of entries that can be nearest to anything in it.  If only one is left,
the block's sums go to it unread.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.tables import release_shuffles, stored
from shopstream.llm.vectors import hilbert_keys, matrix, packed, products, shape, unpacked, usable, whole

BLOCK = 256
BLOCKS = "part int, rows long, low binary, high binary, sums binary, keys binary, vectors binary"


def part_blocks(df: DataFrame, parts: int, size: int, spread: float, scale: int) -> DataFrame:
    """Stored blocks of the parts of all vectors in ``df`` (key, vector)."""

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch["vector"], parts * size)
            for part in range(parts):
                own = rows[:, part * size : (part + 1) * size]
                columns = [pa.array(np.full(len(own), part, np.int32)), batch["key"], pa.array(packed(whole(own, scale)), pa.binary())]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(hilbert_keys(own, spread, 4), pa.binary())], ["part", "key", "cells", "place"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = batch["part"].to_numpy()
            bounds = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
            for start, end in zip(bounds[:-1], bounds[1:]):
                for at in range(start, end, BLOCK):
                    own = batch.slice(at, min(BLOCK, end - at))
                    rows = unpacked(own["cells"].to_pylist(), np.int32, size)
                    row = [rows.min(0), rows.max(0), rows.sum(0, dtype=np.int64), own["key"].to_numpy(), rows]
                    cells = [pa.array([part[at]], pa.int32()), pa.array([len(rows)], pa.int64()), *[pa.array([x.tobytes()], pa.binary()) for x in row]]
                    yield pa.RecordBatch.from_arrays(cells, [c.split()[0] for c in BLOCKS.split(", ")])

    keyed = df.mapInArrow(placed, "part int, key long, cells binary, place binary")
    ordered = keyed.repartitionByRange("part", "place", "key").sortWithinPartitions("part", "place", "key")
    return stored(ordered.mapInArrow(cut, BLOCKS), "part_blocks")


def shortlist(entries: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The entries that can be nearest to a vector in the box, in order."""
    entries, low, high = (x.astype(np.int64) for x in (entries, low, high))
    least = np.square(np.maximum(np.maximum(low - entries, entries - high), 0)).sum(1)
    most = np.square(np.maximum(np.abs(entries - low), np.abs(entries - high))).sum(1)
    return np.flatnonzero(least <= most.min())


def nearest(rows: np.ndarray, entries: np.ndarray, listed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest listed entry, the first one of equals, and its squared distance."""
    short = entries[listed]
    squares = np.square(short, dtype=np.int64).sum(1)
    apart = squares - 2 * products(rows, short).astype(np.int64)
    best = apart.argmin(1)
    return listed[best], apart[np.arange(len(rows)), best] + np.square(rows, dtype=np.int64).sum(1)


def moved(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with every entry in the middle of the parts nearest to it, rounded down."""
    parts, entries, size = books.shape

    def gathered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, counts = np.zeros(books.shape, np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            for block in batch.itertuples():
                listed = shortlist(books[block.part], *(unpacked([x], np.int32) for x in (block.low, block.high)))
                if len(listed) == 1:
                    sums[block.part, listed[0]] += unpacked([block.sums], np.int64)
                    counts[block.part, listed[0]] += block.rows
                    continue
                rows = unpacked([block.vectors], np.int32, size)
                codes, _ = nearest(rows, books[block.part], listed)
                np.add.at(sums[block.part], codes, rows)
                counts[block.part] += np.bincount(codes, minlength=entries)
        part, entry = np.nonzero(counts)
        place = lambda x: np.repeat(x, size)
        yield pd.DataFrame(
            {"part": place(part), "entry": place(entry), "at": np.tile(np.arange(size), len(part)), "total": sums[part, entry].ravel(), "rows": place(counts[part, entry])}
        )

    found = blocks.drop("keys").mapInPandas(gathered, "part int, entry int, at int, total long, rows long")
    # as many rows as the codebooks have numbers
    found = found.groupBy("part", "entry", "at").agg(F.sum("total").alias("total"), F.sum("rows").alias("rows")).toPandas()
    books = books.copy()
    books[found["part"], found["entry"], found["at"]] = found["total"] // found["rows"]
    return books


def compress(
    df: DataFrame,
    parts: int = 4,
    entries: int = 256,
    rounds: int = 4,
    scale: int = 1024,
    identity: str = "vec_id",
    vector: str = "embedding",
) -> tuple[DataFrame, np.ndarray]:
    """The rows with ``codes`` (an entry index for each part) and ``error``, and the codebooks.

    Components are multiplied by ``scale`` and rounded down; all later arithmetic is exact.  A
    vector is cut into ``parts`` equal parts, each with a codebook of its own, which starts with
    the vectors of the ``entries`` smallest ids.  Each round moves every entry to the mean of the
    parts nearest to it; unused ones stay.  ``error`` sums the squared distances of a row's parts
    to their entries; of equally near entries the first counts.  The codebooks are an array of
    (part, entry, component).

    Rows without a vector, or with a null or non-finite component, are left out.  Shorter vectors
    are filled up with zeros.  Ids may repeat or be null: null ones come first.  Fewer rows than
    ``entries`` give smaller codebooks, and an empty table gives an empty result.  Columns named
    ``codes`` or ``error`` are replaced.
    """
    release_shuffles(df.sparkSession)
    rows = df.drop("codes", "error").where(usable(vector))
    # equal vectors have equal codes, so equal keys are as good as one
    key = F.xxhash64(identity, F.col(identity).isNull(), vector)
    width, spread = shape(rows, vector)
    size = -(-width // parts)
    first = rows.select(F.col(identity).alias("id"), F.col(vector).alias("vector")).orderBy("id", "vector").limit(entries)
    first = first.select("vector").toArrow()["vector"].combine_chunks()
    books = whole(matrix(first, parts * size), scale).reshape(-1, parts, size).transpose(1, 0, 2).astype(np.int64)
    blocks = part_blocks(rows.select(key.alias("key"), F.col(vector).alias("vector")), parts, size, spread, scale)
    for _ in range(rounds if len(first) else 0):
        books = moved(blocks, books)

    def assigned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in batch.itertuples():
                listed = shortlist(books[block.part], *(unpacked([x], np.int32) for x in (block.low, block.high)))
                codes, errors = nearest(unpacked([block.vectors], np.int32, size), books[block.part], listed)
                yield pd.DataFrame({"~key": unpacked([block.keys], np.int64), "part": block.part, "code": codes, "error": errors})

    found = blocks.drop("rows", "sums").mapInPandas(assigned, "`~key` long, part int, code int, error long")
    of_part = [F.max(F.when(F.col("part") == p, F.struct("code", "error"))).alias(f"p{p}") for p in range(parts)]
    found = found.groupBy("~key").agg(*of_part)
    error = sum((F.col(f"p{p}.error") for p in range(1, parts)), F.col("p0.error"))
    found = found.select("~key", F.array(*[F.col(f"p{p}.code") for p in range(parts)]).alias("codes"), error.alias("error"))
    return rows.withColumn("~key", key).join(found, "~key").drop("~key"), books


def digest(books: np.ndarray) -> str:
    """SHA-256 of all codebook numbers, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
