"""The corpus pipeline on a small made-up corpus with one document for every stage to drop."""

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_every_stage_takes_effect_and_clean_documents_stay(spark, tmp_path):
    rng = random.Random(8)
    words = ["".join(rng.choices("aeioubcdmn", k=6)) for _ in range(400)]
    text = lambda n=60: " ".join(rng.choices(words, k=n))
    # an invented insult stands for toxic words
    docs = [(i, text() + (" grumplet" * 6 if i % 5 == 0 else ""), f"s{i % 3}") for i in range(900)]
    labels = [(i, 1, int(i % 5 == 0)) for i in range(800)]
    passage = text(20)
    docs += [(1900, docs[1][1] + " end", "s1"), (1901, f"{text(30)} {passage} {text(30)}", "s1")]
    odd = [(1902, "", "s2"), (1903, None, None)]
    for name, rows, schema in (
        ("documents", docs + odd, "doc_id long, text string, source string"),
        ("labels", labels, "doc_id long, quality int, toxic int"),
        ("benchmark", [("q1", passage)], "item_id string, text string"),
    ):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    sharded = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in sharded} == {i for i in range(900) if i % 5} | {1902, 1903}
    sizes = [sum(r.shard == s for r in sharded) for s in range(corpus_pipeline.SHARDS)]
    assert max(sizes) - min(sizes) <= 1


def test_empty_tables_give_no_documents(spark, tmp_path):
    for name, schema in (
        ("documents", "doc_id long, text string, source string"), ("labels", "doc_id long, toxic int"), ("benchmark", "item_id string, text string")
    ):
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
