"""Deleted interpolation: word and word-pair estimates mixed by how often the context was seen.

Counts are kept apart from texts.  Documents lie in blocks of bounded size; a block asks for the
corpus counts of just the words and pairs that occur in it, and gets them back in the order it
asked.  So each table entry moves once per block and not once per occurrence, frequent words make
no heavy keys, and no task holds more than one block or one part of the counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.llm.tables import release_shuffles, stored, uniform, whole_text

#: Text bytes in a block.
BLOCK_BYTES = 8 << 20
#: One in so many training documents is deleted from the counts while mixture weights are learned.
FOLD = 10
#: Steps of the estimates per doubling, and their number, in the table that weights are learned from.
FINE, LEVELS = 4, 160
END = np.uint64(0x9E3779B97F4A7C15)
PAIR = np.uint64(0xD6E8FEB86659FD93)
ONE = np.uint64(1)

ASKED = "part int, block int, asked array<long>, counts array<int>"
ANSWERED = "part int, block int, counts array<long>, rest array<long>"
SCORED = "doc_id long, held_out boolean, n_tokens long, n_known long, base_logs double, score double"


class WordHashes(dict):
    """Even 64-bit hashes of words."""

    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh3_64_intdigest(word) & ~1
        return value


def grams_of(texts: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of all words and of all pairs with the word before, and the tokens per text.

    A text is its words and one end; the end also stands before the first word.  Word keys are
    even and pair keys odd.
    """
    hashes, sizes, keys = WordHashes(), [], []
    for text in texts:
        words = text.encode("utf-8").lower().split()
        keys.append(np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words)))
        keys.append(np.array([END & ~ONE]))
        sizes.append(len(words) + 1)
    single = np.concatenate(keys)
    mixed = (np.roll(single, 1) * PAIR) ^ (single >> ONE)
    mixed ^= mixed >> np.uint64(29)
    return single, (mixed * END) | ONE, np.array(sizes)


def ask(parts: int):
    """Per block, its distinct keys with their training counts, split into ``parts`` by key."""

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        single, pairs, sizes = grams_of(rows["body"])
        trained = np.repeat(rows["trained"].to_numpy(bool), sizes)
        keys, at = np.unique(np.concatenate([single, pairs]), return_inverse=True)
        counts = np.bincount(at, np.tile(trained, 2), len(keys)).astype(np.int32)
        order, ends = by_part(keys, parts)
        out = [
            (part, key[0], keys[own].view(np.int64), counts[own])
            for part, own in enumerate(np.split(order, ends))
            if len(own)
        ]
        return pd.DataFrame(out, columns=["part", "block", "asked", "counts"])

    return run


def by_part(keys: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that groups sorted keys by part, and where parts end."""
    part = ((keys >> np.uint64(8)) % np.uint64(parts)).astype(np.int64)
    return np.argsort(part, kind="stable"), np.cumsum(np.bincount(part, minlength=parts))[:-1]


def answer(fold_blocks: int):
    """Per part, corpus counts in each block's own order; ``rest`` leaves out the deleted documents.

    One more row, for block -1, holds the part's training tokens, distinct words and deleted tokens.
    """

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        asked = [np.asarray(a).view(np.uint64) for a in rows["asked"]]
        keys, at = np.unique(np.concatenate(asked), return_inverse=True)
        counts = np.concatenate(list(rows["counts"]))
        deleted = np.repeat(rows["block"].to_numpy() < fold_blocks, [len(a) for a in asked])
        total = np.bincount(at, counts, len(keys)).astype(np.int64)
        rest = total - np.bincount(at, counts * deleted, len(keys)).astype(np.int64)
        words = (keys & ONE) == 0
        seen = [total[words].sum(), (total[words] > 0).sum(), (total - rest)[words].sum()]
        places = np.split(at, np.cumsum([len(a) for a in asked])[:-1])
        none = np.empty(0, np.int64)
        out = [(key[0], b, total[p], rest[p] if b < fold_blocks else none) for b, p in zip(rows["block"], places)]
        out.append((key[0], -1, np.array(seen), none))
        return pd.DataFrame(out, columns=["part", "block", "counts", "rest"])

    return run


def looked_up(rows: pd.DataFrame, answers: pd.DataFrame, parts: int, column: str) -> tuple[np.ndarray, ...]:
    """Counts of each token, of its pair and of the word before, and the tokens per text."""
    single, pairs, sizes = grams_of(rows["body"])
    keys, at = np.unique(np.concatenate([single, pairs]), return_inverse=True)
    order, _ = by_part(keys, parts)
    counts = np.empty(len(keys), np.int64)
    counts[order] = np.concatenate(list(answers.sort_values("part")[column]))
    word, pair = counts[at[: len(single)]], counts[at[len(single) :]]
    return word, pair, np.roll(word, 1), sizes


def bucket_of(context: np.ndarray) -> np.ndarray:
    """Contexts seen equally often, to a power of two, share their mixture weights."""
    return np.floor(np.log2(context + 1)).astype(np.int64)


def observe(parts: int, kept_tokens: int):
    """How often deleted documents show each (context bucket, pair estimate, word estimate)."""

    def level(share: np.ndarray) -> np.ndarray:
        with np.errstate(divide="ignore"):
            return np.where(share > 0, np.clip(LEVELS - 1 + np.round(FINE * np.log2(share)), 1, LEVELS - 1), 0).astype(np.int64)

    def run(key: tuple, rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        word, pair, context, _ = looked_up(rows, answers, parts, "rest")
        pair_level, word_level = level(pair / np.maximum(context, 1)), level(word / max(kept_tokens, 1))
        cells, n = np.unique((bucket_of(context) * LEVELS + pair_level) * LEVELS + word_level, return_counts=True)
        return pd.DataFrame({"cell": cells, "n": n})

    return run


def learn_weights(cells: np.ndarray, n: np.ndarray, vocabulary: int, steps: int = 60) -> np.ndarray:
    """Expectation-maximisation, per context bucket, of the weights of pair, word and uniform estimates."""
    weights = np.tile([0.4, 0.5, 0.1], (64, 1))
    weights[0] = [0.0, 0.8, 0.2]
    share = np.where((levels := np.arange(LEVELS)) > 0, 2.0 ** ((levels - LEVELS + 1) / FINE), 0.0)
    bucket = cells // LEVELS**2
    estimates = np.stack([share[cells // LEVELS % LEVELS], share[cells % LEVELS], np.full(len(cells), 1 / (vocabulary + 1))], 1)
    for b in np.unique(bucket):
        own, times = estimates[bucket == b], n[bucket == b, None]
        for _ in range(steps):
            parts = own * weights[b]
            # half a count for each estimate keeps every weight above zero
            expected = (times * parts / parts.sum(1, keepdims=True)).sum(0) + 0.5 * (own.max(0) > 0)
            weights[b] = expected / expected.sum()
    return weights


def score_block(parts: int, tokens: int, vocabulary: int, weights: np.ndarray):
    def run(key: tuple, rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        word, pair, context, sizes = looked_up(rows, answers, parts, "counts")
        mix = weights[bucket_of(context)]
        chance = mix[:, 0] * pair / np.maximum(context, 1) + mix[:, 1] * word / max(tokens, 1) + mix[:, 2] / (vocabulary + 1)
        starts = np.cumsum(sizes) - sizes
        return pd.DataFrame(
            {
                "doc_id": rows["doc_id"].astype("Int64"),
                "held_out": ~rows["trained"].astype(bool),
                "n_tokens": sizes,
                "n_known": np.add.reduceat((word > 0).astype(np.int64), starts),
                "base_logs": np.add.reduceat(np.log10(word + 1), starts),
                "score": np.add.reduceat(np.log10(chance), starts),
            }
        )

    return run


def score_texts(df: DataFrame, trained: Column, identity: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of every whole text under a model of the rows where ``trained`` holds.

    Tokens are words between ASCII white space with A-Z lower-cased, then one end.  Returns per
    row: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (words alone, each count raised by one) and ``score``.

    Null texts count as empty: one token, the end.  Repeated rows are scored and counted one by
    one; null ids are kept.  With nothing to train on, every token has the uniform probability.
    """
    release_shuffles(df.sparkSession)
    rows = df.select(
        F.col(identity).cast("long").alias("doc_id"), F.coalesce(trained, F.lit(True)).alias("trained"), whole_text(text).alias("body")
    )
    size = rows.agg(F.sum(F.octet_length("body") + 1)).first()[0] or 0
    parts = size // BLOCK_BYTES + 1
    fold_blocks = parts // FOLD + 1
    dealt = uniform(31, "doc_id", "body")
    deleted = F.col("trained") & (uniform(37, "doc_id", "body") < 1 / FOLD)
    block = F.when(deleted, F.floor(dealt * fold_blocks)).otherwise(fold_blocks + F.floor(dealt * parts))
    blocks = rows.withColumn("block", block.cast("int"))
    asked = blocks.groupBy("block").applyInPandas(ask(parts), ASKED)
    answers = stored(asked.groupBy("part").applyInPandas(answer(fold_blocks), ANSWERED), "language_model")

    sums = [F.sum(F.col("counts")[i]) for i in range(3)]
    tokens, vocabulary, deleted_tokens = (n or 0 for n in answers.where("block = -1").agg(*sums).first())

    def together(which: Column) -> tuple:
        return blocks.where(which).groupBy("block").cogroup(answers.where(which).groupBy("block"))

    observed = together(F.col("block").between(0, fold_blocks - 1)).applyInPandas(observe(parts, tokens - deleted_tokens), "cell long, n long")
    table = observed.groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    weights = learn_weights(table["cell"].to_numpy(np.int64), table["n"].to_numpy(np.int64), vocabulary)
    scored = together(F.col("block") >= 0).applyInPandas(score_block(parts, tokens, vocabulary, weights), SCORED)
    base = F.col("base_logs") - F.col("n_tokens") * F.log10(F.lit(float(tokens + vocabulary + 1)))
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), base.alias("base_score"), "score"
    )
