"""Tests for mixing sources according to target weights."""

from collections import Counter

import pytest
from pyspark.sql.functions import expr, lit

from footfall.llm.mixing import mix_sources, compute_sampling_rates
from footfall.llm.queries import MIX_OPTIONS, source_mix
from tests.comparing import assert_rows, collect_sorted_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    read_parquet_rows,
)
from tests.rows import make_df


def test_redistributes_excess_from_capped_sources(spark):
    # In code point order the weights are 3, 1, 2, 3, 1. Capping "B" pushes "b" over its cap too.
    sizes = {"a": 400, None: 420, "b": 170, "B": 10, "é": 0}
    docs = make_df(
        spark,
        DOCUMENT_SCHEMA,
        [(0, "w\x0b" * size, source) for source, size in sizes.items()],
    )
    assert_rows(
        compute_sampling_rates(docs, **MIX_OPTIONS).select(
            "source", "weight", "target"
        ),
        [("B", 3.0, 20.0), ("b", 2.0, 340.0), ("é", 3.0, 0.0)]
        + [("a", 1.0, 570.0), (None, 1.0, 570.0)],
    )


def test_upsampled_source_meets_target_deterministically(spark):
    source_col = expr(
        "if(doc_id % 3 = 0, 'hot', if(doc_id % 3 = 1, null, 'other'))"
    ).alias("source")
    docs = (
        spark.range(30_000)
        .toDF("doc_id")
        .select("*", lit("a b").alias("text"), source_col)
    )
    weights = {"hot": 5, None: 1}
    mixed_rows = collect_sorted_rows(mix_sources(docs, weights, max_rate=4))
    assert Counter(row[2] for row in mixed_rows) == pytest.approx(
        {"hot": 25_000, None: 5_000}, rel=0.03
    )
    assert {(row[2], n) for row, n in Counter(mixed_rows).items()} == {
        ("hot", 2),
        ("hot", 3),
        (None, 1),
    }
    assert_rows(mix_sources(docs.repartition(7), weights, max_rate=4), mixed_rows)


def test_stored_corpus_mix_matches_budget(spark, small_shop):
    docs_by_id = {
        row["doc_id"]: row for row in read_parquet_rows(small_shop, "documents")
    }
    rows = source_mix(spark, small_shop).collect()
    sizes = {
        doc_id: len(row["text"].encode().split()) for doc_id, row in docs_by_id.items()
    }
    assert {row.doc_id: row.size for row in rows} == sizes
    targets = {docs_by_id[row.doc_id]["source"]: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert sum(row.taken for row in rows) == pytest.approx(
        sum(targets.values()), rel=0.05
    )
    assert all(
        row.taken <= 2 * row.size and row.target <= 2 * row.source_size for row in rows
    )


def test_edge_case_rows_and_empty_table(spark):
    docs = make_edge_case_documents(spark)
    upsampled_df = mix_sources(docs, [1], budget=3)
    assert upsampled_df.columns == docs.columns
    expected = [(*row, "kept") for row in EDGE_CASE_ROWS] * 2
    assert_rows(upsampled_df.select("doc_id", "text", "source", "copies"), expected)
    assert mix_sources(documents(spark, []), **MIX_OPTIONS).collect() == []
