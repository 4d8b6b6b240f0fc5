"""One job per corpus operation, each over whole tables of a folder.

Every job takes (spark, folder), where `folder` holds the tables as
`<table>.parquet`, and returns one row per judged row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.llm import divergence, language, mixing, near_duplicates, packing, personal_data, quality_model, quality_rules, secret_scan, token_counts, url_rules, vector_search
from agora.llm.text import fold


def _held_out(folds: int, held: int):
    """True for rows kept out of learning; a row without an id never is."""
    return F.coalesce(fold("doc_id", folds) == held, F.lit(False))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from two thirds of the labels.

    (doc_id, held_out, score, predicted); a score of at least 0.5 predicts 1.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = _held_out(3, 1)
    scored = quality_model.score_quality(docs, quality_model.learn(docs, labels, ~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_tokens(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Bytes and tokens of every document: (doc_id, n_bytes, n_tokens, over_limit).

    `tokenizer_file` defaults to word_bpe_49k.json in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_counts.count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them.

    (doc_id, held_out, lang_pred, score).
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = _held_out(4, 2)
    found = language.identify(docs, language.learn(docs, ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix with set source weights takes of every document.

    (doc_id, size, source_size, target, taken).
    """
    mixed = mixing.mix(spark.read.parquet(f"{folder}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


URL_RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to crawl every page: (page_id, host, path, rule, template, verdict)."""
    return url_rules.judge_urls(spark.read.parquet(f"{folder}/pages.parquet"), URL_RULES)


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of every document and whether the rules keep it."""
    return quality_rules.judge(spark.read.parquet(f"{folder}/documents.parquet"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of every document: (doc_id, n_shingles, component_id, kept)."""
    return near_duplicates.find_near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """The training sequence of every piece of every document.

    (doc_id, copy, start, length, sequence_id, position), in words. Near
    copies never share a sequence.
    """
    return packing.pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), near_copies=True)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth id: (query_id, rank, vec_id, score)."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return vector_search.nearest(vectors, F.col("vec_id") % 100 == 0)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts per pattern, their digest and all spans."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return personal_data.find_personal_data(docs, personal_data.learn())


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How sources differ within each language: (lang, source, part, item, value, rank)."""
    return divergence.source_divergence(spark.read.parquet(f"{folder}/documents.parquet"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts per pattern, their digest and all spans."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return secret_scan.find_secrets(docs, secret_scan.learn_words(docs))
