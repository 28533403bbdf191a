"""Corpus queries: each applies one operator to a whole table and returns its full result.

All take ``(spark, base_dir)`` and read ``<base_dir>/<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tejido.llm import (centroids, mixing, packing, quality, scoring, simhash, surrogates, token_files, url_filter,
                        vector_forest)
from tejido.llm.shared import stored
from tejido.llm.tokens import tokenizer_path
from tejido.sources.tables import read_table, scratch_dir

TOKENIZER = "word_bpe_49k.json"
SURROGATE_KEY = "documents"  # a deployment passes its own secret to the operator
# Whole domains, or parts of sites, that are always kept or left out.
URL_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"),
             ("com/de/", "block")]


def _fold(remainder: int) -> Column:
    """Whether a document falls in the given fifth of all ids."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == remainder, F.lit(False))


def pack_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's pieces in training sequences of at most 4096 tokens."""
    return packing.pack(read_table(spark, base_dir, "documents"), tokenizer_path(TOKENIZER), end_id=2)


def score_with_language_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-probability of every document under a context-tree model of four fifths of them, and under word counts."""
    return scoring.score_documents(read_table(spark, base_dir, "documents"), _fold(1))


def token_file_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes all documents as bit-packed token files and returns what a reader finds in them."""
    path = scratch_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, base_dir, "documents"), path, tokenizer_path(TOKENIZER), end_id=1)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def score_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document; the labels of one fifth are never seen in training."""
    docs = read_table(spark, base_dir, "documents")
    labels = read_table(spark, base_dir, "labels").where(~_fold(0))
    score = quality.scorer(quality.train(docs, labels))
    return (docs.select("doc_id", _fold(0).alias("held_out"), score(F.col("text")).alias("score"))
            .withColumn("predicted", quality.is_good(F.col("score")).cast("int")))


def mix_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix with three cycling source weights takes."""
    docs = read_table(spark, base_dir, "documents")
    sized = stored(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")), "sizes")
    return (mixing.with_copies(sized, mixing.mixing_plan(sized))
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source"))


def group_near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest id it is linked to."""
    groups = simhash.simhash_groups(read_table(spark, base_dir, "documents"), shingle=3, max_bits=3)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def replace_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with surrogates for personal data and secrets, and the kinds of what was replaced."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return (surrogates.with_surrogates(docs, key=SURROGATE_KEY, kinds_col="kinds")
            .withColumn("n_replaced", F.size("kinds")))


def link_near_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links of every embedding at cosine 0.95 or more, and one kept vector per connected group."""
    return vector_forest.near_vectors(read_table(spark, base_dir, "embeddings"))


def judge_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which pages to keep by their URL: by rules where one fits, else by the words in host and path."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return url_filter.judge_urls(read_table(spark, base_dir, "pages"), rules)


def cluster_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eight clusters of all embeddings in exact integers, with each vector's distance to its centroid."""
    return centroids.clusters(read_table(spark, base_dir, "embeddings"))
