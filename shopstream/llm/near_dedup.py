"""Near-duplicate documents by min-max hashing over word shingles."""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.llm.similar import Permutations, band_keys, bands_for, candidate_groups, confirmed_components
from shopstream.llm.tables import release_shuffles, rows_listed, stored, whole_text

ROWS = 8


def shingle_hashes(size: int):
    """A function from a text to the sorted distinct hashes of its ``size``-word shingles.

    Words stand between ASCII white space, with A-Z lower-cased.  A text of fewer words is one
    shingle, and a text without words has none.
    """

    def shingles(text: str) -> np.ndarray:
        words = text.encode("utf-8").lower().split()
        if not words:
            return np.empty(0, np.uint64)
        if len(words) < size:
            return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))], np.uint64)
        single = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        mixed = single[: len(words) - size + 1]
        for i in range(1, size):
            mixed = (mixed * np.uint64(0xD6E8FEB86659FD93)) ^ single[i : len(words) - size + 1 + i]
            mixed ^= mixed >> np.uint64(32)
        return np.unique(mixed)

    return shingles


def signer(size: int, percent: int):
    """Set size, identity of the whole set, and band keys of a text.

    Every permutation gives two signature values, its smallest and its largest hash; each agrees
    between two sets with their Jaccard similarity, so half the permutations fill all bands.
    """
    bands = bands_for(percent / 100, ROWS)
    shingles = shingle_hashes(size)

    @F.pandas_udf("n_shingles long, node long, bands array<long>")
    def signed(texts: pd.Series) -> pd.DataFrame:
        permutations, out = Permutations(bands * ROWS // 2), []
        for text in texts:
            own = shingles(text)
            node = xxhash.xxh3_64_intdigest(own.tobytes()) - (1 << 63)
            keys = band_keys(permutations.extremes((own >> np.uint64(32)).astype(np.uint32), both=True), ROWS) if len(own) else None
            out.append((len(own), node, keys))
        return pd.DataFrame(out, columns=["n_shingles", "node", "bands"])

    return signed


def parts(signed: str) -> list[Column]:
    return [F.col(signed)["n_shingles"].alias("n_shingles"), F.col(signed)["node"].alias("~node"), F.col(signed)["bands"].alias("~bands")]


def find_duplicates(df: DataFrame, shingle_words: int = 5, percent: int = 80, identity: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``n_shingles``, ``component_id``, ``kept`` and ``copy`` to every row.

    Documents are linked if the Jaccard similarity of their shingle sets is at least ``percent``
    in a hundred, checked on the whole sets.  ``component_id`` is the smallest id reachable over
    links and ``kept`` marks its row.  Equal sets are compared once, however many copies there
    are.  ``copy`` numbers kept rows with the same id and shingles from 0, so ``kept and copy = 0``
    leaves one row of each group.

    Null and empty texts have no shingles and are linked with nothing.  Ids may repeat or be
    null: rows without an id are kept unless their group has a row with one.  Columns named like
    the added ones are replaced.
    """
    release_shuffles(df.sparkSession)
    added = ["n_shingles", "component_id", "kept", "copy"]
    # plain columns, so that a join which needs no text moves none
    rows = df.drop(*added).withColumn("~signed", signer(shingle_words, percent)(whole_text(text)))
    signed = stored(rows.select(*[c for c in rows.columns if c != "~signed"], *parts("~signed")), "signatures")
    filled = signed.where("n_shingles > 0").select(
        F.col("~node").alias("node"), F.col("~bands").alias("bands"), F.col(identity).alias("identity"), whole_text(text).alias("body")
    )
    groups = stored(candidate_groups(filled.select("node", "bands").dropDuplicates(["node"])), "candidates")
    first = filled.groupBy("node").agg(F.min("identity").alias("identity"))
    # of equal sets only the first document's text is read and moved
    place = F.xxhash64("node", "identity").alias("place")
    wanted = stored(first.join(groups, "node").select(place, "node", "group"), "compared")
    members = rows_listed(filled.select(place, "body"), wanted, "place").select("group", "node", "body").dropDuplicates(["node"])
    found = confirmed_components(members, shingle_hashes(shingle_words), percent)
    smallest = first.join(found, "node", "left")
    smallest = stored(smallest.withColumn("component", F.coalesce("component", "node")), "smallest")
    heads = smallest.groupBy("component").agg(F.min("identity").alias("~head"))
    heads = smallest.join(heads, "component").select(F.col("node").alias("~node"), "~head")
    component = F.when(F.col("n_shingles") > 0, F.col("~head")).otherwise(F.col(identity))
    result = signed.drop("~bands").join(heads, "~node", "left").withColumn("component_id", component)
    result = result.withColumn("kept", F.col(identity).eqNullSafe(F.col("component_id")))
    # kept rows share a window only with rows of the same id and shingles; the others' numbers mean nothing
    same = Window.partitionBy(identity, "~node", "kept").orderBy(F.lit(0))
    return result.withColumn("copy", F.row_number().over(same) - 1).drop("~node", "~head")
