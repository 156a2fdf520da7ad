"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)`` and works on all that the stage before it kept.  All
but the last return the columns of ``documents``.  Verdicts are joined back by doc_id, so rows
repeated under one id stand or fall together, and a row without an id is never rejected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.llm import jobs, language_id, minhash, quality_rules, suffix_dedup
from tracelake.llm.storage import stored


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def keep_sound_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return _without(docs, quality_rules.judge_quality(docs).where("NOT kept"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no language that the labelled ones show."""
    return _without(docs, language_id.identify_language(docs, language_id.fit_centroids(docs)).where("rejected"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents that share four fifths of their five-word shingles, keep the one with the smallest id."""
    return _without(docs, minhash.near_duplicates(docs, percent=80).where("NOT kept"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut strings of 100 bytes that stand earlier in the corpus out of the texts."""
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    found = suffix_dedup.remove_repeats(docs, length=100, carry=others)
    text = F.col("kept_text")
    new = {"doc_id": F.col("doc_id"), "text": text, "n_chars": F.length(text)} | {c: F.col("carried")[c] for c in others}
    return found.select(*(new[c].cast(docs.schema[c].dataType).alias(c) for c in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the tokenised documents in as few training sequences as best fit needs."""
    return jobs.packed(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", keep_sound_texts),
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``, each stored before the next one reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
