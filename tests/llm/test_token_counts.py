"""Tests that chunked token counts match the tokenizer libraries' counts for the full text."""

import os
import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from footfall.llm import encoders
from footfall.llm.queries import document_tokens
from footfall.llm.token_counts import count_tokens
from tests.comparing import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
    read_parquet_rows,
)


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def make_reference_counter(name):
    if name.endswith(".model"):
        processor = SentencePieceProcessor(model_file=tokenizer_path(name))
        return lambda text: len(processor.encode(text))
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_chunked_count_matches_full_text_count(spark, name):
    # Synthetic, deliberately garbled text that puts chunk boundaries inside special tokens and accents.
    parts = [
        " ",
        " ",
        "   ",
        "\n",
        "<|endoftext|>",
        "it's",
        "'ll",
        "é",
        "İ",
        "ΟΔΟΣ",
        "😀",
    ]
    parts += ["2024", "!?", "字", " ", "\x1c", "</s>", "understanding"]
    rng = random.Random(3)
    texts = ["".join(rng.choices(parts, k=rng.choice([5, 60, 900]))) for _ in range(60)]
    texts += [
        generate_text(1, 2000),
        generate_text(2, 900) + " " + "ab" * 200 + " " + generate_text(3, 900),
        "ab" * 1500,
    ]
    counts_df = count_tokens(
        documents(spark, texts), tokenizer_path(name), stride=200, overlap=100
    )
    rows = sorted(counts_df.collect())
    assert [row.n_tokens for row in rows] == list(
        map(make_reference_counter(name), texts)
    )
    regular_chunks, widened_chunks, unsplit_chunks = (row.n_chunks for row in rows[-3:])
    assert regular_chunks > 50 > widened_chunks > unsplit_chunks == 1


def test_stored_document_counts_match_reference_with_small_stride(spark, small_shop):
    docs = spark.read.parquet(f"{small_shop}/documents.parquet")
    counts_df = count_tokens(docs, tokenizer_path("word_bpe_49k.json"), stride=512)
    reference_counter = make_reference_counter("word_bpe_49k.json")
    rows = read_parquet_rows(small_shop, "documents")
    expected = [(row["doc_id"], reference_counter(row["text"] or "")) for row in rows]
    assert_rows(counts_df.select("doc_id", "n_tokens"), expected)


def test_word_cache_eviction_retains_earliest_entries(monkeypatch):
    monkeypatch.setattr(encoders, "_REMEMBERED_WORDS", 40)
    monkeypatch.setattr(encoders, "_KEPT_WORDS", 30)
    tokenizer, word_cache = encoders.JsonEncoder.load(
        Path(tokenizer_path("word_bpe_49k.json")).read_bytes()
    )
    texts = ["the", *(generate_text(seed, 25) for seed in range(20))]
    counts = list(map(encoders.JsonEncoder(tokenizer, word_cache).count, texts))
    assert counts == list(map(make_reference_counter("word_bpe_49k.json"), texts))
    assert "the" in word_cache and len(word_cache) <= 40 + 25


def test_edge_case_rows_and_empty_table(spark, tmp_path):
    make_edge_case_documents(spark).write.parquet(f"{tmp_path}/documents.parquet")
    reference_counter = make_reference_counter("word_bpe_49k.json")
    texts = [(doc_id, text or "") for doc_id, text, _ in EDGE_CASE_ROWS]
    sizes = [
        (doc_id, len(text.encode()), reference_counter(text)) for doc_id, text in texts
    ]
    assert_rows(
        document_tokens(spark, str(tmp_path)).drop("n_chunks"),
        [(*row, row[2] > 2048) for row in sizes],
    )
    assert (
        count_tokens(
            documents(spark, []), tokenizer_path("piece_bpe_32k.model")
        ).collect()
        == []
    )
