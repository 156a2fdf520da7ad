"""Jobs over a folder of tables: each applies one operator to a whole table.

Every job is ``(spark, folder) -> DataFrame``; the folder holds ``documents.parquet``,
``embeddings.parquet``, ``pages.parquet`` and ``labels.parquet``.  Jobs that need a vocabulary
read its file from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.llm import (
    language_id, minhash, packing, quality_classifier, quality_rules, sentence_pieces, suffix_dedup,
    token_counts, url_rules, vector_join
)


#: Hosts and paths whose verdict is settled; the longest fitting one counts.
HOST_RULES = [
    url_rules.prefix_rule(url_rules.ALLOW, "org", "/"),
    url_rules.prefix_rule(url_rules.BLOCK, "example.org", "/es/"),
    url_rules.prefix_rule(url_rules.BLOCK, "example.org", "/en/1"),
    url_rules.prefix_rule(url_rules.ALLOW, "com", "/fr/"),
    url_rules.prefix_rule(url_rules.BLOCK, "com", "/de/"),
]


#: Tokens in a training sequence, and those that a short context holds.
SEQUENCE_TOKENS, CONTEXT_TOKENS = 2048, 1024


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _fold(id_col: str, folds: int) -> Column:
    """Fold of a document: the CRC-32 of its id as text, modulo the number of folds."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of each document, and whether the quality rules keep it."""
    judged = quality_rules.judge_quality(_documents(spark, folder))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document; every third document is held out from learning."""
    docs = _documents(spark, folder)
    held_out = _fold("doc_id", 3) == 1
    model = language_id.fit_centroids(docs.where(~held_out))
    found = language_id.identify_language(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document; the labels of every fifth document are held out."""
    docs = _documents(spark, folder)
    held_out = _fold("doc_id", 5) == 0
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
    model = quality_classifier.fit_machine(docs, labels.select("doc_id", F.col("quality").alias("label")))
    found = quality_classifier.score_quality(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their five-word shingles."""
    found = minhash.near_duplicates(_documents(spark, folder), percent=85)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on each page's address: settled hosts and paths first, then unwanted host words."""
    rules = HOST_RULES + [url_rules.word_rule(w) for w in url_rules.UNWANTED_HOST_WORDS]
    return url_rules.judge_urls(spark.read.parquet(f"{folder}/pages.parquet"), rules)


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Size of each document in bytes and tokens, and how many characters fit a short context."""
    counted = token_counts.count_tokens(_documents(spark, folder), _tokenizer("byte_bpe_50k.json"), CONTEXT_TOKENS)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"), "fit_chars")


def packed(docs: DataFrame) -> DataFrame:
    """Training sequences of ``docs``: where each piece of each tokenised document lies."""
    pieces = packing.token_pieces(docs, _tokenizer("byte_bpe_50k.json"), SEQUENCE_TOKENS)
    pieces = pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    return packing.pack_best_fit(pieces, SEQUENCE_TOKENS)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences of all documents."""
    return packed(_documents(spark, folder))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece tokens of each document, and whether they decode to the same text."""
    encoded = sentence_pieces.encode_texts(_documents(spark, folder), _tokenizer("piece_bpe_32k.model"))
    return encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids", "round_trip")


def link_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings of one label with a cosine of 0.98 or more, linked and grouped."""
    return vector_join.link_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), least_cosine=0.98)


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without strings of 100 bytes that stand earlier in the corpus."""
    found = suffix_dedup.remove_repeats(_documents(spark, folder), length=100)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
