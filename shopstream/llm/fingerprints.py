"""Compression-like similarity: minimum hashes over the phrases of a Lempel-Ziv parse."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.tables import whole_text

#: Hashes in a signature; the likeness of larger texts is known to about 0.04.
SIZE = 128

COMPARED = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
    "edited_fingerprint string, near_edited double, near_next double"
)


def phrases(text: str) -> set[str]:
    """Dictionary phrases: each is the longest phrase seen so far and one more character.

    Every text starts with an empty dictionary, so a shared beginning gives the same phrases.
    The unfinished phrase at the end repeats an earlier one and adds nothing.
    """
    known: set[str] = set()
    add, phrase = known.add, ""
    for letter in text:
        phrase += letter
        if phrase not in known:
            add(phrase)
            phrase = ""
    return known


def signature(text: str) -> np.ndarray:
    """The ``SIZE`` smallest distinct phrase hashes, in order; fewer if there are fewer phrases."""
    hashes = np.fromiter(map(xxhash.xxh32_intdigest, phrases(text)), np.uint32)
    return np.unique(hashes)[:SIZE]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated Jaccard similarity of two phrase sets, exact while both are small.  Two empty sets are alike."""
    lowest = np.union1d(a, b)[:SIZE]
    if not len(lowest):
        return 1.0
    return float((np.isin(lowest, a) & np.isin(lowest, b)).sum() / len(lowest))


def as_string(signed: np.ndarray) -> str:
    return signed.astype(">u4").tobytes().hex()


def fingerprint(df: DataFrame, text: str = "text", column: str = "fingerprint") -> DataFrame:
    """Add each whole text's signature as a hex string; null and empty texts get the empty string."""

    @F.pandas_udf("string")
    def signed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: as_string(signature(t)))

    return df.withColumn(column, signed(whole_text(text)))


def with_successors(df: DataFrame, identity: str, text: str) -> DataFrame:
    """Rows (identity, body, guest) dealt by ranges of ``identity`` and sorted within each.

    Every range ends with the first row of the next one as a ``guest``, and the last range with
    the very first row, so a task finds each row's successor without seeing other ranges.
    """
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lowest = -(1 << 63)
    rows = df.select(F.col(identity).cast("long").alias("identity"), whole_text(text).alias("body"))
    rows = rows.withColumn("place", F.coalesce("identity", F.lit(lowest)))
    cuts = F.percentile_approx("place", [i / ranges for i in range(1, ranges)] or [0.5], 100 * ranges)
    first, found = rows.agg(F.min("place"), cuts).first()
    starts = sorted({c for c in found or [] if c > first})
    own = F.size(F.filter(F.lit(starts).cast("array<long>"), lambda s: s <= F.col("place"))) if starts else F.lit(0)
    before = F.when(F.col("place") == first, len(starts)).when(F.col("place").isin(starts), F.col("own") - 1)
    homes = F.array(F.struct(F.col("own").alias("range"), F.lit(False).alias("guest")), F.struct(before.alias("range"), F.lit(True).alias("guest")))
    return (
        rows.withColumn("own", own.cast("int"))
        .withColumn("home", F.explode(F.filter(homes, lambda h: h["range"].isNotNull())))
        .select("identity", "place", "body", F.col("home.range").alias("range"), F.col("home.guest").alias("guest"))
        .repartitionById(len(starts) + 1, "range")
        .sortWithinPartitions("guest", "place", "body")
        .select("identity", "body", "guest")
    )


def compare_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each row against its edited text and its successor, one row behind the input."""
    held = None
    for batch in batches:
        out = []
        for identity, body, guest in zip(batch["identity"], batch["body"], batch["guest"]):
            signed = signature(body)
            if held is not None:
                name, text, own = held
                half = len(text) // 2
                edited = text[: len(text) - half] + body[:half]
                changed = signature(edited)
                digest = hashlib.sha256(edited.encode("utf-8")).hexdigest()
                out.append((name, len(text), digest, as_string(own), as_string(changed), likeness(own, changed), likeness(own, signed)))
            if guest:
                held = None
                break
            held = identity, body, signed
        yield pd.DataFrame(out, columns=[c.split()[0] for c in COMPARED.split(", ")]).astype({"doc_id": "Int64"})
        if held is None and len(batch):
            return


def compare_with_edits(df: DataFrame, identity: str = "doc_id", text: str = "text") -> DataFrame:
    """How fingerprints react to an edit: every text against itself with its second half replaced.

    The last half of the characters gives way to the beginning of the next text in order of
    ``identity`` (after the last comes the first).  Returns the length, both fingerprints, the
    edited text's SHA-256 and the likeness to the edited and to the next text.

    Null texts count as empty and null ids come first.  Rows that repeat an id follow each other
    in text order; a single row is its own successor; an empty table gives an empty result.
    """
    return with_successors(df, identity, text).mapInPandas(compare_rows, COMPARED)
