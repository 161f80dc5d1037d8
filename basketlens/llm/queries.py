"""Corpus jobs over a folder of tables: each takes a session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm import (
    centroid_clustering,
    compression,
    decontamination,
    filter_audit,
    fingerprint_dedup,
    html_extraction,
    language_id,
    minhash_forest,
    packing,
    token_counts,
    url_filter,
)
from basketlens.session import path_join


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(path_join(sf_dir, f"{name}.parquet"))


def tokenizer_file(name: str) -> bytes:
    """Content of a vocabulary file in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return fingerprint_dedup.near_duplicates(table(spark, sf_dir, "documents"))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document is taken from benchmark items."""
    found = decontamination.find_contamination(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, by models that never saw the held-out third."""
    docs = table(spark, sf_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    languages = language_id.learn_languages(docs.where(~held_out))
    found = language_id.identify_language(docs.select("doc_id", "text"), languages)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte")


URL_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page's URL is accepted, by rules and a model learned from them."""
    judged = url_filter.judge_urls(table(spark, sf_dir, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "difference")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word statistics, compression ratio and verdict of every document."""
    return compression.assess_quality(table(spark, sf_dir, "documents").select("doc_id", "text")).drop("text")


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count of every document, and how much of it fits into a sequence of 1,024 tokens."""
    tokenizer = tokenizer_file("byte_bpe_50k.json").decode()
    return token_counts.count_tokens(table(spark, sf_dir, "documents").select("doc_id", "text"), tokenizer).drop("text")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page."""
    return html_extraction.extract_text(table(spark, sf_dir, "pages").select("page_id", "url", "html"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training sequence that each piece of each document goes to, counted in tokens."""
    return packing.pack_texts(table(spark, sf_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def filter_order_effects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What five document filters remove in every order, per language.

    A short, B repetitive, C shouting, D marked-up, E copy of a document with a smaller id.
    """
    failures = filter_audit.count_failures(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))
    return filter_audit.audit_orders(failures, "ABCDE")


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group of documents that share 85 % of their word shingles, and which one to keep."""
    return minhash_forest.near_duplicates(table(spark, sf_dir, "documents"))


def vector_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The cluster of every embedding."""
    return centroid_clustering.cluster_vectors(table(spark, sf_dir, "embeddings"))
