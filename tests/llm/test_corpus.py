"""Operators that use the whole corpus: shards, mixtures, toxicity and language scores."""

import math
import random
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from shopstream.llm import language_model, mixing, sharding, toxicity

DOCUMENT = "doc_id long, text string, source string"


def documents(spark):
    rows = [(i, "w " * (i % 7 + 1), "big" if i % 3 else "small") for i in range(300)] + [(None, None, None), (5, "", ""), (5, "", "")]
    return spark.createDataFrame(rows, DOCUMENT)


def test_shards_match_the_mixture(spark):
    placed = sharding.interleave(documents(spark).withColumn("slot", F.lit("old")), 10).collect()
    by_shard = {s: [r for r in placed if r.shard == s] for s in range(10)}
    assert {len(rows) for rows in by_shard.values()} <= {30, 31}
    for rows in by_shard.values():
        assert sorted(r.slot for r in rows) == list(range(len(rows)))
        assert abs(sum(r.source == "big" for r in rows) - 20) <= 2
    assert sharding.interleave(documents(spark).where("false"), 10).count() == 0


def test_mixture_repeats_small_sources(spark):
    df = documents(spark)
    mixed = mixing.mix(df, max_repeats=1.5).collect()
    times = Counter(r.doc_id for r in mixed if r.source == "small")
    tokens = {s: sum(r.n_tokens for r in mixed if r.source == s) for s in ("big", "small")}
    own = {r.source: r.n for r in df.groupBy("source").agg(F.sum(F.size(F.split(F.trim("text"), " "))).alias("n")).collect()}
    assert Counter(r.doc_id for r in mixed if r.source == "big") == {i: 1 for i in range(300) if i % 3}
    assert set(times.values()) == {1, 2}
    assert abs(tokens["small"] / own["small"] - 1.5) < 0.05
    assert sum(not r.n_tokens for r in mixed) == 3


def test_weights_meet_the_entropy(spark):
    sources = spark.createDataFrame([("a", 900), ("b", 90), ("c", 10), ("d", 0)], "stratum string, tokens long")
    _, weighted = mixing.tempered_weights(sources, target_entropy=0.9)
    weights = {r.stratum: r.weight for r in weighted.collect()}
    assert abs(-sum(w * math.log(w) for w in weights.values() if w) - 0.9) < 1e-4
    assert weights["d"] == 0 and abs(sum(weights.values()) - 1) < 1e-9


def test_toxicity_finds_unseen_misspellings(spark):
    # invented insults stand for toxic words
    rng = random.Random(1)
    plain = ["".join(rng.choices("aeioubcdmn", k=6)) for _ in range(300)]
    texts = [" ".join(rng.choices(plain, k=40) + (["grumplet" + rng.choice(["s", "er", ""])] if i % 4 == 0 else [])) for i in range(400)]
    rows = [(i, t, int(i % 4 == 0)) for i, t in enumerate(texts)] + [(900, None, 0), (901, "x", None)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(labelled.drop("toxic"), labelled.drop("text"))
    new = [(1, " ".join(plain[:50]) + " grumpletzz"), (2, " ".join(plain[100:160])), (3, None), (4, "")]
    found = {r.doc_id: r.score for r in toxicity.score(spark.createDataFrame(new, "doc_id long, text string"), model).collect()}
    assert found[1] > 0.7 and max(found[2], found[3], found[4]) < 0.5


def test_copies_of_a_text_train_as_one_heavier_text(spark):
    rows = [("often", 1)] * 6 + [("once", 1)] + [("plain", 0)] * 3
    labelled = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, toxic int")
    sample, all_rows = toxicity.draw(labelled.drop("toxic"), labelled.drop("text"), "doc_id", "text", "toxic", 1000)
    sample = sample.toPandas()
    weights = toxicity.sample_weights(sample, all_rows).tolist()
    found = sorted((text, toxic, round(weight, 5)) for text, toxic, weight in zip(sample["text"], sample["toxic"], weights))
    assert found == [("often", 1, 1.8), ("once", 1, 0.3), ("plain", 0, 0.9)]


def test_toxicity_without_labels_or_texts(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.fit(*nothing)
    some = spark.createDataFrame([(1, "a"), (None, None)], "doc_id long, text string")
    assert [r.score for r in toxicity.score(some, model).collect()] == [0.5, 0.5]
    assert toxicity.score(nothing[0], model).count() == 0


def test_language_scores(spark):
    rng = random.Random(2)
    rows = [(i, " ".join("abcdefgh"[(s + j) % 8] for j in range(rng.randrange(30)))) for i in range(200) for s in [rng.randrange(8)]]
    df = spark.createDataFrame([*rows, (500, None), (501, "A a never")], "doc_id long, text string")
    trained = F.col("doc_id") % 5 != 1
    found = {r.doc_id: r for r in language_model.score_texts(df, trained).collect()}
    tokens = {i: [*(t or "").lower().split(), None] for i, t in [*rows, (500, None), (501, "A a never")]}
    counts = Counter(w for i, ws in tokens.items() if i % 5 != 1 for w in ws)
    total, distinct = sum(counts.values()), len(counts)
    for i, ws in tokens.items():
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in ws)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(ws), sum(counts[w] > 0 for w in ws), total)
        assert abs(found[i].base_score - base) < 1e-6 and found[i].score < 0
    held = [r for r in found.values() if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert language_model.score_texts(df.where("false"), trained).count() == 0


def test_counts_above_32_bits_are_whole():
    most = 2**31 - 1
    rows = pd.DataFrame({"block": [0, 1, 2], "asked": [np.array([2, 4]), np.array([2]), np.array([2])], "counts": [np.array([most, 1]), np.array([most]), np.array([most])]})
    found = language_model.answer(1)((0,), rows).set_index("block")
    assert found["counts"][0].tolist() == [3 * most, 1] and found["rest"][0].tolist() == [2 * most, 0]
    assert found["counts"][-1].tolist() == [3 * most + 1, 2, most + 1]


def test_learned_weights_are_normalised():
    weights = language_model.learn_weights(np.array([5, 4000, 90_000]), np.array([3, 2, 9]), 10)
    assert np.allclose(weights.sum(1), 1)
