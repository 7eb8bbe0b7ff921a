"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Every stage takes ``(spark, docs, base_dir)`` and returns documents; ``run`` writes each stage's
result and reads it back for the next one, so a failed run loses one stage at most.  As a stage
begins, the working tables of earlier ones are deleted; their results must be written by then.

Null and empty texts are kept: they are neither toxic nor copies, and hold no benchmark passage.
An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.llm import decontamination, mixing, near_dedup, sharding, toxicity
from shopstream.llm.tables import remove_stored, stored
from shopstream.sources.tables import read_table

SHARDS = 24
TOXIC = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that a model of the labelled ones finds less than 70 percent likely to be toxic."""
    remove_stored(spark, keep=1)
    labels = read_table(spark, base_dir, "labels").select("doc_id", "toxic")
    model = toxicity.fit(docs, labels)
    return toxicity.score(docs, model, column="toxicity").where(f"toxicity < {TOXIC}").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles agree to 80 in 100."""
    remove_stored(spark, keep=1)
    found = near_dedup.find_duplicates(docs, shingle_words=5, percent=80)
    return found.where("kept and copy = 0").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without ten consecutive words of a benchmark item."""
    remove_stored(spark, keep=1)
    found = decontamination.find_overlaps(docs, read_table(spark, base_dir, "benchmark"))
    return found.where("n_hit = 0").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, with small sources repeated, at most to twice the rate of the largest."""
    remove_stored(spark, keep=1)
    return mixing.mix(docs, max_repeats=2.0).select(*docs.columns)


def assign_shards(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents with their ``shard`` and ``slot``; every shard has the mixture of the whole."""
    remove_stored(spark, keep=1)
    return sharding.interleave(docs, SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the folder's documents; returns the sharded documents."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), f"pipeline_{name}")
    return docs
