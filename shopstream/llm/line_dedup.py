"""Fuzzy line deduplication across documents by MinHash over character shingles."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from operator import or_

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shopstream.llm.similar import SLICE_KEYS, band_keys, bands_for, confirmed_components, sketches, sliced, sliced_groups
from shopstream.llm.tables import release_shuffles, remove_tables, rows_listed, stored, whole_text

#: With runs of four characters, lines from 39 characters on stay similar at 80 in 100 if one inner
#: character differs.  Runs of three make unrelated lines up to half alike.
SHINGLE, ROWS = 4, 5
#: Lines signed at once; their hashes fit a processor's cache.
PIECE = 500
MIX = np.uint64(0xD6E8FEB86659FD93)


def run_hashes(text: str) -> np.ndarray:
    """Hashes of all runs of four characters; hashes of two neighbouring pairs are joined."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    pairs = (codes[:-1] << np.uint64(32)) | codes[1:]
    pairs += np.uint64(1)
    hashes = pairs[:-2] * MIX
    hashes ^= hashes >> np.uint64(32)
    hashes ^= pairs[2:]
    hashes *= MIX
    hashes ^= hashes >> np.uint64(32)
    hashes *= MIX
    return hashes


def character_runs(lines: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of four characters, line after line, and how many each line has.

    A line of fewer characters is one run, filled up with zeros.
    """
    filled = [line.ljust(SHINGLE, "\0") for line in lines]
    sizes = np.fromiter(map(len, filled), np.int64, len(filled))
    hashes = run_hashes("".join(filled))
    # runs that begin in a line's last three characters reach into the next line
    inside = np.ones(len(hashes), bool)
    across = np.cumsum(sizes)[:-1, None] - np.arange(1, SHINGLE)
    inside[across.ravel()] = False
    return hashes[inside], sizes - SHINGLE + 1


def character_shingles(line: str) -> np.ndarray:
    """Sorted distinct hashes of the line's runs of four characters; a shorter line is one shingle."""
    hashes = run_hashes(line.ljust(SHINGLE, "\0"))
    hashes.sort()
    return hashes[np.append(True, hashes[1:] != hashes[:-1])]


def signer(percent: int, slices: int):
    """Band keys of lines (node, line), dealt to slices; lines repeated in a batch are signed once."""
    bands = bands_for(percent / 100, ROWS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, first = np.unique(batch["node"].to_numpy(), return_index=True)
            lines = batch["line"].take(pa.array(first)).to_pylist()
            pieces = [character_runs(lines[at : at + PIECE]) for at in range(0, len(lines), PIECE)]
            if pieces:
                yield sliced(np.concatenate([band_keys(sketches(*piece, bands * ROWS), ROWS) for piece in pieces]), nodes, slices)

    return run


@F.pandas_udf(StringType())
def without_lines(texts: pd.Series, dropped: pd.Series) -> pd.Series:
    """The texts without the lines at the given positions."""

    def rest(text: str | None, gone: np.ndarray | None) -> str | None:
        if text is None or gone is None:
            return text
        gone = set(gone.tolist())
        return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)

    return pd.Series([rest(t, g) for t, g in zip(texts, dropped)], dtype=object)


def without_edges(line: Column) -> Column:
    """The line without white space around it.  Trimming walks through the whole line, so others are left alone."""
    blanks = " \t\r"
    edged = reduce(or_, [at(line, F.lit(blank)) for at in (F.startswith, F.endswith) for blank in blanks])
    return F.when(edged, F.btrim(line, F.lit(blanks))).otherwise(line)


def drop_similar_lines(df: DataFrame, percent: int = 80, identity: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep one line of every group of similar lines over all documents.

    Lines are parted by line feeds and compared without the white space around them.  Two are
    linked if the Jaccard similarity of their character shingles is at least ``percent`` in a
    hundred.  Of each connected group the first line stays: that of the smallest id, then of
    the earliest position.  Adds ``n_lines`` and ``n_dropped`` and replaces the text.

    Blank lines always stay.  Null texts stay null, with no lines.  Rows that repeat both id and
    text count as one document and come out alike; rows without an id come first.
    """
    release_shuffles(df.sparkSession)
    body = whole_text(text)
    document = F.xxhash64(F.col(identity), F.col(identity).isNull(), body)
    places = df.select(F.col(identity).alias("identity"), document.alias("document"), F.posexplode(F.split(body, "\n")).alias("at", "line"))
    places = places.withColumn("line", without_edges(F.col("line"))).where("line != ''")
    places = places.withColumn("node", F.xxhash64("line"))
    slim = stored(places.select("identity", "document", "at", "node"), "line_places")

    slices = slim.count() * bands_for(percent / 100, ROWS) // SLICE_KEYS + 1
    dealt = places.select("node", "line").mapInArrow(signer(percent, slices), "slice int, bands array<int>, nodes array<long>")
    groups = stored(sliced_groups(dealt, slices), "line_candidates")
    # only candidates' texts are shuffled, so the documents are read again for them
    members = rows_listed(places.select("node", F.col("line").alias("body")), groups, "node").dropDuplicates(["node"])
    found = confirmed_components(members.select("group", "node", "body"), character_shingles, percent)
    remove_tables(groups)

    # most lines are like no other: they are left out before places are compared
    slim = slim.join(found, "node", "left").select("identity", "document", "at", F.coalesce("component", "node").alias("component"))
    repeated = slim.groupBy("component").count().where("count > 1").select("component")
    shared = stored(slim.join(repeated, "component"), "line_nodes")
    place = F.struct("identity", "document", "at")
    heads = shared.groupBy("component").agg(F.min(place).alias("head"))
    gone = shared.join(heads, "component").where(place != F.col("head")).groupBy("document").agg(F.collect_set("at").alias("gone"))
    gone = stored(gone, "lines_gone")
    rows = df.drop("n_lines", "n_dropped").select(F.struct("*").alias("row"), document.alias("document")).join(gone, "document", "left")
    own = F.col(f"row.{text}")
    cleaned = F.coalesce(without_lines(F.when(F.col("gone").isNotNull(), own.cast("string")), "gone"), own)
    kept = [cleaned.alias(c) if c == text else F.col("row")[c].alias(c) for c in df.columns if c not in ("n_lines", "n_dropped")]
    unbroken = F.replace(own.cast("string"), F.lit("\n"))
    n_lines = F.when(own.isNull(), 0).otherwise(F.octet_length(own.cast("string")) - F.octet_length(unbroken) + 1)
    return rows.select(*kept, n_lines.alias("n_lines"), F.coalesce(F.size("gone"), F.lit(0)).alias("n_dropped"))
