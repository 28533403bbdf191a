"""Training-corpus pipeline: quality filter, near-copy removal, surrogates for personal data, source mixing, packing.

Each stage takes ``(spark, docs, base_dir)`` and returns a DataFrame; its result is written as Parquet and read again as the next
stage's ``docs``.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tejido.llm import mixing, packing, quality, simhash, surrogates
from tejido.llm.queries import SURROGATE_KEY, TOKENIZER
from tejido.llm.shared import stored
from tejido.llm.tokens import tokenizer_path
from tejido.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops the documents that a classifier trained on ``labels`` rejects."""
    score = quality.scorer(quality.train(docs, read_table(spark, base_dir, "labels")))
    return docs.where(quality.is_good(score(F.col("text"))))


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies; rows are numbered first, as ids may be null or repeated."""
    rows = stored(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered")
    groups = simhash.simhash_groups(rows, shingle=3, max_bits=3, id_col="__row")
    return simhash.one_per_group(rows, groups, "__row").drop("__row")


def replace_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Puts surrogates in place of personal data and secrets; ``n_chars`` follows the new text."""
    changed = surrogates.with_surrogates(docs, key=SURROGATE_KEY)
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeats or leaves out documents until the sources have their target weights."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Packs the documents into training sequences."""
    return packing.pack(docs, tokenizer_path(TOKENIZER), end_id=2)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", filter_quality),
    ("near copies", drop_near_copies),
    ("personal data", replace_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the packed pieces."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, base_dir)
