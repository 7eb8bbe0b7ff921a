"""Toxicity scores from averaged character n-gram vectors under a linear softmax."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.ranks import running_total
from shopstream.llm.tables import stored, uniform, whole_text

WORDS = re.compile(r"\w+")
BUCKETS, SIZE = 1 << 17, 8
GRAMS = (3, 4, 5)
#: An n-gram gets a vector if it is in so many training texts, and if the toxic ones among them
#: are further from their expected number than so many standard deviations.  N-grams that say
#: nothing about the label would only dilute the average of a long text.
LEAST_TEXTS, LEAST_DEVIATIONS = 5, 4.0
#: Neutral subwords that every average includes, so that one faint hint can't decide a text.
NEUTRAL = 8
#: Words remembered per task while scoring.
REMEMBERED = 500_000


def subwords(word: str) -> list[int]:
    """Hash buckets of the word and its character n-grams, with its edges marked."""
    marked = f"<{word}>"
    parts = {marked[i : i + n] for n in GRAMS for i in range(len(marked) - n + 1)} | {marked}
    return [zlib.crc32(p.encode("utf-8")) % BUCKETS for p in parts]


class Bags:
    """Training texts as bags of telling subwords; a text's shares sum to just under one."""

    def __init__(self, texts: list[str], toxic: np.ndarray):
        known: dict[str, np.ndarray] = {}
        texts_with, toxic_with, rows = np.zeros(BUCKETS), np.zeros(BUCKETS), []
        for text, label in zip(texts, toxic):
            words = set(WORDS.findall(text.lower()))
            for word in words:
                if word not in known:
                    known[word] = np.array(subwords(word), np.int32)
            own, counts = np.unique(np.concatenate([known[w] for w in words] or [np.empty(0, np.int32)]), return_counts=True)
            texts_with[own] += 1
            toxic_with[own] += label
            rows.append((own, counts.astype(np.int32)))
        share = toxic.mean()
        spread = np.sqrt(np.maximum(texts_with, 1) * share * (1 - share))
        telling = np.abs(toxic_with - texts_with * share) >= LEAST_DEVIATIONS * spread
        self.telling = np.flatnonzero((texts_with >= LEAST_TEXTS) & telling)
        place = np.full(BUCKETS, -1)
        place[self.telling] = np.arange(len(self.telling))
        self.rows = []
        for own, counts in rows:
            keep = place[own] >= 0
            self.rows.append((place[own[keep]], counts[keep] / (counts[keep].sum() + NEUTRAL)))

    def batch(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Subwords, shares and the text each pair belongs to."""
        parts = [self.rows[i] for i in which]
        return (
            np.concatenate([own for own, _ in parts]),
            np.concatenate([shares for _, shares in parts]),
            np.repeat(np.arange(len(which)), [len(own) for own, _ in parts]),
        )


def train(texts: list[str], toxic: np.ndarray, weights: np.ndarray, epochs: int = 12, rate: float = 0.03, seed: int = 5):
    """Each bucket's part of the log odds (nan: not telling) and the bias.

    Vectors and softmax are learned together by Adam.  After training only the difference of
    the two classes' logits matters, and it is linear in the average, so a bucket keeps one
    number: its vector times the difference of the class weights.
    """
    bags, rng = Bags(texts, toxic), np.random.default_rng(seed)
    many = len(bags.telling)
    params = [rng.normal(0, 0.1, (many, SIZE)), rng.normal(0, 0.1, (2, SIZE)), np.zeros(2)]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    truth, batches, step = np.eye(2)[toxic.astype(int)], -(-len(texts) // 128), 0
    for _ in range(epochs):
        for which in np.array_split(rng.permutation(len(texts)), batches):
            vectors, classes, bias = params
            own, shares, row = bags.batch(which)
            mean = np.stack([np.bincount(row, vectors[own, k] * shares, len(which)) for k in range(SIZE)], 1)
            logits = mean @ classes.T + bias
            odds = np.exp(logits - logits.max(1, keepdims=True))
            error = (odds / odds.sum(1, keepdims=True) - truth[which]) * weights[which, None] / len(which)
            back = error @ classes
            slopes = [
                np.stack([np.bincount(own, back[row, k] * shares, many) for k in range(SIZE)], 1),
                error.T @ mean,
                error.sum(0),
            ]
            step += 1
            pace = rate * (1 - step / (epochs * batches + 1)) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            for p, g, m, v in zip(params, slopes, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= pace * m / (np.sqrt(v) + 1e-8)
    vectors, classes, bias = params
    slope = np.full(BUCKETS, np.nan, np.float32)
    slope[bags.telling] = vectors @ (classes[1] - classes[0])
    return slope, float(bias[1] - bias[0])


def sample_weights(sample: pd.DataFrame, all_rows: dict[int, int]) -> np.ndarray:
    """Weights of the sampled texts that restore their copies and the classes' true shares."""
    toxic, copies = sample["toxic"].to_numpy(), sample["copies"].to_numpy()
    share = np.array([all_rows[0], all_rows[1]]) / sum(all_rows.values())
    return ((share / np.bincount(toxic, copies, minlength=2) * len(toxic))[toxic] * copies).astype(np.float32)


def trained(all_rows: dict[int, int]):
    def run(sample: pd.DataFrame) -> pd.DataFrame:
        sample = sample.sort_values(["toxic", "hash"])
        slope, bias = train(sample["text"].tolist(), sample["toxic"].to_numpy(), sample_weights(sample, all_rows))
        return pd.DataFrame({"slope": [slope.tobytes()], "bias": [bias]})

    return run


def draw(
    documents: DataFrame, labels: DataFrame, identity: str, text: str, label: str, sample_bytes: int, seed: int = 11
) -> tuple[DataFrame, dict[int, int]]:
    """Distinct texts (hash, text, toxic, copies) of both classes, and the number of all rows of each.

    The sample is drawn from hashes and sizes, so only its own texts move.
    """
    body = whole_text(text)
    sized = documents.select(F.col(identity).alias("id"), F.xxhash64(body).alias("hash"), (F.octet_length(body) + 1).alias("bytes"))
    marks = labels.select(F.col(identity).alias("id"), (F.col(label) == 1).cast("int").alias("toxic")).where("toxic is not null")
    rows = stored(sized.join(marks, "id"), "toxicity")
    texts = rows.groupBy("hash", "toxic").agg(F.count("*").alias("copies"), F.max("bytes").alias("bytes"), F.min("id").alias("id"))
    ordered = running_total(texts.withColumn("key", uniform(seed, "hash")), ["toxic"], "key", ["hash"], "bytes", slices=256)
    drawn = stored(ordered.where(F.col("before") < sample_bytes).select("id", "hash", "toxic", "copies"), "toxicity_sample")
    # ids may repeat, so the hash tells which text is meant; the drawn rows are no more than the sample has bytes
    whole = documents.select(F.col(identity).alias("id"), body.alias("text"), F.xxhash64(body).alias("hash"))
    sample = whole.join(F.broadcast(drawn), ["id", "hash"]).drop("id").dropDuplicates(["hash", "toxic"])
    return sample, {r["toxic"]: r["n"] for r in rows.groupBy("toxic").agg(F.count("*").alias("n")).collect()}


def fit(
    documents: DataFrame,
    labels: DataFrame,
    identity: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    sample_bytes: int = 8_000_000,
):
    """Train on whole texts of labelled documents: of each class, distinct texts in seeded order up to ``sample_bytes``.

    That bound is the only limit on what training reads.  A text weighs as much as it has
    copies, and the classes' true shares, counted over all labelled rows, weigh the sample.
    Rows without an id or a label are left out.  Without labels of both kinds every text scores the
    share of toxic labels.

    One task trains on the sample and returns the weights.
    """
    sample, all_rows = draw(documents, labels, identity, text, label, sample_bytes)
    if len(all_rows) < 2:
        share = 0.5 if not all_rows else 0.999 if 1 in all_rows else 0.001
        return np.full(BUCKETS, np.nan, np.float32), float(np.log(share / (1 - share)))
    model = sample.groupBy(F.lit(0).alias("all")).applyInPandas(trained(all_rows), "slope binary, bias double").first()
    return np.frombuffer(model["slope"], np.float32), model["bias"]


class WordSlopes(dict):
    """A word's summed log odds and how many of its n-grams are known."""

    def __init__(self, slope: np.ndarray):
        super().__init__()
        self.slope = slope

    def __missing__(self, word: str) -> tuple[float, int]:
        parts = self.slope[subwords(word)]
        parts = parts[~np.isnan(parts)]
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = found = (float(parts.sum()), len(parts))
        return found


def score(df: DataFrame, model: tuple[np.ndarray, float], text: str = "text", column: str = "score") -> DataFrame:
    """Add the probability (0 to 1) that the whole text is toxic; null and empty texts get the bias alone."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def probability(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        slope, bias = shared.value
        words = WordSlopes(slope)
        for texts in batches:
            odds = []
            for text in texts:
                found = [words[w] for w in set(WORDS.findall(text.lower()))]
                odds.append(bias + sum(s for s, _ in found) / (sum(n for _, n in found) + NEUTRAL))
            yield pd.Series(1 / (1 + np.exp(-np.clip(odds, -50, 50))), dtype="float64")

    return df.withColumn(column, probability(whole_text(text)))
