"""Queries that apply the corpus operators to a source's tables with production settings.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html). Each query returns a result for every input row.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, lit, sha2, size

from footfall.llm.byte_network import Network
from footfall.llm.decontamination import find_contamination
from footfall.llm.frames import null_to_empty
from footfall.llm.html_extraction import extract_main_text
from footfall.llm.mixing import compute_sampling_rates, with_copy_counts, word_count
from footfall.llm.near_duplicates import find_duplicate_clusters
from footfall.llm.quality import ACCEPT_THRESHOLD, fit_quality_model, quality_score
from footfall.llm.sharding import assign_shards, text_size
from footfall.llm.token_counts import count_tokens
from footfall.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from footfall.sources.tables import read_raw_table
from footfall.workspace import materialize

NUM_SHARDS = 16
TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
URL_RULES = (
    Rule(BLOCK, "net"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)
MIX_OPTIONS = {"weights": (3, 1, 2), "budget": 1.5, "max_rate": 2.0}


def document_shards(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document a slot in one of 16 byte-balanced shards and checksum its text."""
    documents = read_raw_table(spark, source, "documents")
    with_stats = documents.withColumns(
        {"size": text_size(), "text_crc32": crc32(null_to_empty())}
    )
    return assign_shards(with_stats, NUM_SHARDS).select(
        *("doc_id", "size", "text_crc32"),
        lit("bytes").alias("law"),
        *("shard", "slot"),
        lit(None).cast("int").alias("grown_shard"),
    )


def document_tokens(
    spark: SparkSession, source: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Count each document's tokens and flag documents that exceed the context window.

    By default the tokenizer is loaded from the directory set in the ``TOKENIZER_DIR`` environment
    variable.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    counts = count_tokens(read_raw_table(spark, source, "documents"), path)
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks")


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Decide whether to crawl each URL by rule, falling back to similarity to rule-matched URLs."""
    return classify_urls(read_raw_table(spark, source, "pages"), URL_RULES)


def benchmark_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's words that overlap a benchmark passage and summarize matched items."""
    tables = (
        read_raw_table(spark, source, name) for name in ("documents", "benchmark")
    )
    return find_contamination(*tables).select(
        *("doc_id", "n_words", "n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_classes(spark: SparkSession, source: str) -> DataFrame:
    """Cluster documents at a Jaccard threshold of 0.85 and flag the one to keep in each cluster."""
    documents = read_raw_table(spark, source, "documents")
    return find_duplicate_clusters(documents, threshold=0.85).drop("key")


def is_held_out() -> Column:
    """Return whether a document is in the 20% held-out test split."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def train_quality_network(spark: SparkSession, source: str) -> Network:
    """Train the quality classifier on the source's labelled documents, excluding the test split."""
    labels = read_raw_table(spark, source, "labels").where(~is_held_out())
    return fit_quality_model(read_raw_table(spark, source, "documents"), labels)


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's quality probability and predicted label."""
    score = quality_score(train_quality_network(spark, source))
    documents = read_raw_table(spark, source, "documents")
    scored = documents.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= ACCEPT_THRESHOLD).cast("int")
    )


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    return extract_main_text(read_raw_table(spark, source, "pages"))


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return how many words each document adds to the training mix, with its source's target."""
    documents = read_raw_table(spark, source, "documents")
    word_counts = materialize(
        documents.select("doc_id", "source", word_count().alias("size"))
    )
    rates = compute_sampling_rates(word_counts, size=col("size"), **MIX_OPTIONS)
    sampled_words = (col("size") * col("copies")).alias("taken")
    copy_counts = with_copy_counts(word_counts, rates)
    return copy_counts.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )
