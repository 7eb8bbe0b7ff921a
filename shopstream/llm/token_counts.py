"""Exact token counts under a byte-level BPE vocabulary, without producing the tokens."""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.tables import whole_text

#: How byte-level vocabularies cut text into pieces before merging.
PIECES = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Pieces remembered per task, and the longest piece worth remembering.
REMEMBERED, SHORT = 1_000_000, 64


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary file."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    letters, spare = [], 256
    for byte in range(256):
        letters.append(chr(byte if byte in printable else spare))
        spare += byte not in printable
    return letters


class PieceLengths(dict):
    """Tokens of a piece of text, worked out once per distinct piece."""

    def __init__(self, merges: list[tuple[str, str]]):
        super().__init__()
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(merges)}
        self.letters = byte_letters()

    def __missing__(self, piece: str) -> int:
        n = self.merged_length([self.letters[b] for b in piece.encode("utf-8")])
        if len(piece) <= SHORT:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = n
        return n

    def merged_length(self, symbols: list[str]) -> int:
        """Symbols left after all merges: always the lowest-ranked neighbours first.

        ``after`` and ``before`` link the symbols still there; the heap holds candidate pairs,
        and one whose symbols have changed since is skipped.  Time grows as n log n.
        """
        ranks, size = self.ranks, len(symbols)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = [(ranks[pair], i, pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
        heapq.heapify(heap)
        merges = 0
        while heap:
            _, left, pair = heapq.heappop(heap)
            right = after[left]
            if symbols[left] != pair[0] or right >= size or symbols[right] != pair[1]:
                continue
            merges += 1
            symbols[left], symbols[right] = pair[0] + pair[1], ""
            after[left] = following = after[right]
            if following < size:
                before[following] = left
                if (new := (symbols[left], symbols[following])) in ranks:
                    heapq.heappush(heap, (ranks[new], left, new))
            if (previous := before[left]) >= 0 and (new := (symbols[previous], symbols[left])) in ranks:
                heapq.heappush(heap, (ranks[new], previous, new))
        return size - merges


def read_vocabulary(path: str) -> tuple[list[tuple[str, str]], list[str]]:
    """Merges in rank order and the special strings of a byte-level BPE ``.json`` file."""
    with open(path, encoding="utf-8") as f:
        data = json.load(f)
    pre = data["pre_tokenizer"] or {}
    if data["model"]["type"] != "BPE" or pre.get("type") != "ByteLevel" or pre.get("add_prefix_space") or data["normalizer"]:
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in data["model"]["merges"]]
    return merges, [t["content"] for t in data["added_tokens"]]


def token_counter(spark: SparkSession, vocabulary: str):
    """A function from a text column to its number of tokens.

    A special string inside a text is one token and parts the text around it.  Null counts as
    empty (0 tokens).  Texts are read whole, whatever their length.
    """
    shared = spark.sparkContext.broadcast(read_vocabulary(vocabulary))

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        merges, special = shared.value
        lengths, pieces = PieceLengths(merges), regex.compile(PIECES)
        parted = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        for texts in batches:
            counts = []
            for text in texts:
                parts = parted.split(text) if parted else [text]
                counts.append(len(parts) - 1 + sum(lengths[p] for part in parts for p in pieces.findall(part)))
            yield pd.Series(counts, dtype="int64")

    return lambda text: count(text)


def count_tokens(df: DataFrame, vocabulary: str, limit: int, text: str = "text") -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens); they replace columns so named."""
    body: Column = whole_text(text)
    return (
        df.withColumn("n_tokens", token_counter(df.sparkSession, vocabulary)(body))
        .withColumn("n_bytes", F.octet_length(body).cast("long"))
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )
