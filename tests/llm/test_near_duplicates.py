"""Tests for SetSketch registers and near-duplicate clusters against a brute-force reference."""

import random
from itertools import combinations

import numpy as np
from pyspark.sql.functions import col, concat, expr, lit

from footfall.definitions import load_sql_definition
from footfall.llm import near_duplicates
from footfall.llm.near_duplicates import drop_near_duplicates, find_duplicate_clusters
from footfall.llm.queries import near_duplicate_classes
from footfall.llm.set_sketch import JointLikelihood, merge, sketch
from tests.comparing import assert_matches_sql, assert_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
)


def test_sketches_merge_and_estimate_jaccard_similarity():
    rng = np.random.default_rng(0)
    unions = [rng.integers(-(2**63), 2**63, 1000) for _ in range(200)]
    a, b = (
        np.array([sketch(u[subset]) for u in unions])
        for subset in (np.s_[:950], np.s_[150:])
    )
    assert (merge(a[0], b[0]) == sketch(unions[0])).all()
    assert not sketch(unions[0][:0]).any()
    likelihood = JointLikelihood(a, b, np.full(200, 950), np.full(200, 850))
    estimates = likelihood.estimate()
    assert abs(estimates.mean() - 0.8) < 0.005 and estimates.std() < 0.03
    assert (
        likelihood.may_reach(0.8, 1e-5).all()
        and not likelihood.may_reach(0.894, 1e-5).any()
    )


def brute_force_clusters(texts):
    words = [text.encode().lower().split() for text in texts]
    shingle_sets = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, bool(w)))} for w in words
    ]
    labels = list(range(len(texts)))
    for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2):
        if (
            set_a
            and labels[a] != labels[b]
            and 100 * len(set_a & set_b) >= 85 * len(set_a | set_b)
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def test_dense_and_chained_clusters_match_brute_force(spark):
    rng = random.Random(2)
    # The original is omitted, so most variants fall just below the similarity threshold for any one anchor.
    texts = [
        apply_random_edits(generate_text(1, 150), rng.choice([1, 2, 2, 2, 3]), rng)
        for _ in range(250)
    ]
    texts += [
        f"{generate_text(2, 100)} {generate_text(seed, seed % 25)}"
        for seed in range(100, 200)
    ]
    texts += [generate_text(3, 120)]
    for _ in range(40):
        texts.append(apply_random_edits(texts[-1], 1, rng))
    texts += [
        "A b",
        "a\x0bB ",
        "a b c",
        "É",
        "é",
        "",
        " ",
        "x " * 5,
        "x " * 9,
        "x " * 4,
    ]
    rng.shuffle(texts)
    clusters_df = find_duplicate_clusters(
        documents(spark, texts), threshold=0.85, block_shingles=20_000
    )
    assert_rows(clusters_df.drop("key"), brute_force_clusters(texts))


def test_large_cluster_generates_few_candidate_pairs_per_document(spark, monkeypatch):
    original_verified = near_duplicates._LinkSearch.verified
    pair_counts = []
    monkeypatch.setattr(
        near_duplicates._LinkSearch,
        "verified",
        lambda search, pairs: pair_counts.append(pairs.count())
        or original_verified(search, pairs),
    )
    text_col = concat(
        lit(generate_text(1, 100)), expr("if(id % 2 = 0, '', concat(' ', id))")
    )
    docs = spark.range(6000).select(col("id").alias("doc_id"), text_col.alias("text"))
    assert_rows(
        find_duplicate_clusters(docs).groupBy("component_id").count(), [(0, 6000)]
    )
    # Each document pairs with one anchor per LSH band, usually the same one. All pairs would be 4.5 million.
    assert pair_counts[0] < 3 * 3000


def test_query_matches_sql_definition(spark, small_shop):
    result = near_duplicate_classes(spark, small_shop)
    assert_matches_sql(
        result, small_shop, load_sql_definition("near_duplicate_classes")
    )


def test_deduplicates_edge_case_rows_to_one_per_cluster(spark):
    docs = make_edge_case_documents(spark)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [(*row, "kept") for row in set(EDGE_CASE_ROWS) if row[0] != 5]
    assert_rows(deduplicated_df.select("doc_id", "text", "source", "_key"), expected)
    assert drop_near_duplicates(documents(spark, [])).collect() == []
