"""Benchmark passages inside documents, found by one automaton over the benchmark's word windows."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.tables import whole_text

#: A-Z become a-z; of the other ASCII characters only digits and letters belong to words.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
RUN = re.compile(rb"[^ ]+")
#: Benchmark words per automaton: about 100 MB at windows of ten words.
BLOCK_WORDS = 200_000
SURROGATES = range(0xD800, 0xE000)

FOUND = "n_words long, n_hit long, hit array<int>, items array<string>, spans array<struct<start:int,end:int>>"


def words_of(text: str) -> list[bytes]:
    return text.encode("utf-8").translate(FOLD).split()


class WindowFinder:
    """All windows of a block of items in one Aho-Corasick automaton.

    Every distinct benchmark word is one character, so a document becomes a string with one
    character per word and matches are whole words at known word positions.
    """

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.letters: dict[bytes, str] = {}
        owners: dict[str, set[str]] = {}
        for item, words in items:
            coded = "".join(map(self.letter, words))
            for i in range(max(1, len(coded) - window + 1)):
                owners.setdefault(coded[i : i + window], set()).add(item)
        self.automaton = ahocorasick.Automaton()
        for coded, who in owners.items():
            self.automaton.add_word(coded, (len(coded), tuple(who)))
        self.automaton.make_automaton()

    def letter(self, word: bytes) -> str:
        if word not in self.letters:
            code = len(self.letters) + 1
            self.letters[word] = chr(code if code < SURROGATES.start else code + len(SURROGATES))
        return self.letters[word]

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word ranges covered by windows, in order, and the items they come from."""
        get, ranges, items = self.letters.get, [], set()
        if not self.letters:
            return ranges, items
        for last, (size, who) in self.automaton.iter("".join([get(w, "\0") for w in words])):
            ranges.append((last + 1 - size, last + 1))
            items.update(who)
        return ranges, items


def joined(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ranges with those that overlap or touch made one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((start, end))
    return out


def offsets(text: str, ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Character offsets in the original text of ranges of its words."""
    body = text.encode("utf-8")
    at = [m.span() for m in RUN.finditer(body.translate(FOLD))]
    spans, seen, chars = [], 0, 0
    for start, end in ranges:
        edges = []
        for byte in (at[start][0], at[end - 1][1]):
            chars += len(body[seen:byte].decode("utf-8"))
            seen = byte
            edges.append(chars)
        spans.append(tuple(edges))
    return spans


def scanner(spark, items: list[tuple[str, list[bytes]]], window: int):
    """A column function that adds one block's windows to what earlier blocks have found."""
    shared = spark.sparkContext.broadcast(WindowFinder(items, window))

    @F.pandas_udf(FOUND)
    def scan(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        finder = shared.value
        for texts, hits, owners in batches:
            rows = []
            for text, hit, known in zip(texts, hits, owners):
                words = words_of(text)
                ranges, items = finder.find(words)
                if hit is not None and len(hit):
                    ranges += zip(hit[::2].tolist(), hit[1::2].tolist())
                    items.update(known)
                ranges = joined(ranges)
                spans = [{"start": a, "end": b} for a, b in offsets(text, ranges)] if ranges else []
                n_hit = sum(end - start for start, end in ranges)
                rows.append((len(words), n_hit, [x for r in ranges for x in r], sorted(items), spans))
            yield pd.DataFrame(rows, columns=["n_words", "n_hit", "hit", "items", "spans"])

    return scan


def benchmark_blocks(benchmark: DataFrame, item: str, text: str, size: int) -> Iterator[list[tuple[str, list[bytes]]]]:
    """The benchmark's items with words, in blocks of about ``size`` words; one empty block if there are none."""
    block, held, blocks = [], 0, 0
    for name, body in benchmark.select(F.col(item).cast("string"), whole_text(text)).toLocalIterator():
        if name is None or not (words := words_of(body)):
            continue
        block.append((name, words))
        held += len(words)
        if held >= size:
            yield block
            block, held, blocks = [], 0, blocks + 1
    if block or not blocks:
        yield block


def find_overlaps(
    df: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Mark the words of ``df`` that repeat ``window`` consecutive words of a benchmark item.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased.  An item
    of fewer words is one window.  Adds ``n_words``, ``n_hit`` (words inside any window),
    ``items`` (sorted ids of the items met) and ``spans`` (character offsets in the original
    text); they replace columns so named.

    Items go into automatons of bounded size, one scan of the text for each, so a large
    benchmark costs more scans and not more memory.  Null and empty texts have no words, and
    items without an id or words are never met.
    """
    added = ["n_words", "n_hit", "items", "spans"]
    rows = df.drop(*added).select(F.struct("*").alias("row"), whole_text(text).alias("body"))
    hit, items = F.lit(None).cast("array<int>"), F.lit(None).cast("array<string>")
    for block in benchmark_blocks(benchmark, item, item_text, block_words):
        rows = rows.withColumn("found", scanner(df.sparkSession, block, window)("body", hit, items))
        hit, items = F.col("found.hit"), F.col("found.items")
    return rows.select("row.*", *[F.col(f"found.{name}").alias(name) for name in added])
