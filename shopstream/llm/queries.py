"""Corpus reports over a data folder: each takes ``(spark, base_dir)`` and covers whole tables."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm import decontamination, fingerprints, language_model, line_dedup, mixing, near_dedup, pseudonyms, sharding, token_counts, toxicity, vector_codes, vector_dedup
from shopstream.llm.tables import stored, whole_text
from shopstream.sources.tables import read_table

SHARDS = 24


def shard_assignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's shard and slot; shard row counts differ by one at most."""
    slim = read_table(spark, base_dir, "documents").select(
        "doc_id",
        "source",
        (F.octet_length(whole_text()) + 8).cast("long").alias("size"),
        F.crc32(whole_text()).alias("text_crc32"),
    )
    return sharding.interleave(slim, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """The reading plan of a mixture in which no source is read over twice as often as another."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "source", "text")
    return mixing.mix(documents, max_repeats=2.0).drop("text")


def token_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens.

    The vocabulary is ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts.count_tokens(documents, vocabulary, limit=1024).select("doc_id", "n_bytes", "n_tokens", "over_limit")


def benchmark_overlaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, the words that repeat ten consecutive words of a benchmark item, and the items."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = decontamination.find_overlaps(documents, read_table(spark, base_dir, "benchmark"), window=10)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, from labels of two thirds of them; the rest is held out."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text")
    third = F.crc32(F.col("doc_id").cast("string")) % 3
    labels = read_table(spark, base_dir, "labels").select("doc_id", "toxic")
    model = toxicity.fit(documents.where(third != 1), labels)
    return toxicity.score(documents, model).select(
        "doc_id", F.coalesce(third == 1, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def fingerprint_edits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, with the likeness to both neighbours."""
    return fingerprints.compare_with_edits(read_table(spark, base_dir, "documents"))


def language_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probability of every document under a model of six sevenths of them."""
    seventh = F.crc32(F.col("doc_id").cast("string")) % 7
    return language_model.score_texts(read_table(spark, base_dir, "documents"), trained=seventh != 2)


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to 85 in 100."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return near_dedup.find_duplicates(documents, shingle_words=3, percent=85).select("doc_id", "n_shingles", "component_id", "kept")


def pseudonymous_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms of the same format.

    The key is the session setting ``spark.shopstream.pseudonymKey``.  Without one a random key is
    drawn: pseudonyms then agree within this result, and with no other.
    """
    key = spark.conf.get("spark.shopstream.pseudonymKey", None) or secrets.token_hex(32)
    return pseudonyms.pseudonymise(read_table(spark, base_dir, "documents").select("doc_id", "text"), key)


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the lines that an earlier one has in the same or nearly the same words."""
    return line_dedup.drop_similar_lines(read_table(spark, base_dir, "documents").select("doc_id", "text"), percent=80)


def similar_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of vectors of the same label with a cosine of 0.93 or more."""
    vectors = read_table(spark, base_dir, "embeddings").select("vec_id", "embedding", "label")
    return vector_dedup.find_links(vectors, cosine=0.93).select("vec_id", "n_links", "component_id", "kept")


def compressed_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vector as four bytes, its squared error, and the summed error of its label."""
    vectors = read_table(spark, base_dir, "embeddings").select("vec_id", "embedding", "label")
    coded, books = vector_codes.compress(vectors)
    digits = F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0"))
    coded = stored(coded.select("vec_id", "label", F.array_join(digits, "").alias("code"), "error"), "vector_codes")
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(vector_codes.digest(books)).alias("codebooks_sha256")
    )
