"""The text operators applied to the tables of a data folder.

Each job takes ``(spark, data_dir)``, reads ``<data_dir>/<table>.parquet`` as a whole and
returns one row per document or page, without the texts themselves.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.llm import (html_extract, line_dedup, near_dedup, packing, quality_model, quality_rules, secret_ledger, source_mix,
                             template_decontam, token_counts, warc_bundles)
from clickledger.session import checkpoint_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 80% of their four-word shingles."""
    return near_dedup.near_duplicates(_table(spark, data_dir, "documents"), width=4)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document, found through a new ledger in the checkpoint folder."""
    ledger = f"{checkpoint_dir(spark).rstrip('/')}/secret-ledger-{uuid.uuid4().hex}"
    found = secret_ledger.scan(_table(spark, data_dir, "documents"), ledger)
    spans = F.col("spans")
    base = secret_ledger.of_kinds(spans, 0, 1, 2)
    counts = [F.size(secret_ledger.of_kinds(spans, k)).cast("long").alias(f"n_{secret_ledger.RULES[k].kind}") for k in range(3)]
    return found.select("doc_id", *counts, F.sha2(secret_ledger.spans_text(base), 256).alias("base_sha256"),
                        secret_ledger.spans_text(spans).alias("spans"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts over every text and the verdict of the adaptive quality rules."""
    return quality_rules.judge_documents(_table(spark, data_dir, "documents")).drop("content")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per document, how many of them other documents repeat, and a digest of what stays."""
    kept = line_dedup.drop_repeated_lines(_table(spark, data_dir, "documents"), counts=True)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of 5 : 2 : 1 over the sources takes from every document."""
    sampled = source_mix.sampled_copies(_table(spark, data_dir, "documents"))
    return sampled.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark question, with the question and how much of it they hold."""
    return template_decontam.contaminated(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    texts = html_extract.extract_text(_table(spark, data_dir, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to seekable archives in the checkpoint folder and report what they hold."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/warc-{uuid.uuid4().hex}"
    folder = folder if "://" in folder else f"file://{os.path.abspath(folder)}"
    index = warc_bundles.write_archives(_table(spark, data_dir, "pages"), folder)
    return warc_bundles.read_archives(index).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to"))


def line_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every line of every document, from one encoding of the whole text.

    The vocabulary is ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names.
    """
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return token_counts.count_tokens(_table(spark, data_dir, "documents"), vocabulary)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores from a classifier trained on the labelled documents outside the held-out fold."""
    docs = _table(spark, data_dir, "documents")
    weights = quality_model.fit(docs, _table(spark, data_dir, "labels"))
    scored = quality_model.score(docs.select("doc_id", "text"), weights)
    return scored.select("doc_id", quality_model.held_out(F.col("doc_id")).alias("held_out"), "score",
                         F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into as few sequences of 1024 tokens as possible.

    The vocabulary is ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(_table(spark, data_dir, "documents"), vocabulary)
