"""Tests for the byte-level neural network and the quality filter that uses it."""

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from footfall.llm.byte_network import (
    split_into_chunks,
    compute_gradient,
    probability,
    train,
)
from footfall.llm.quality import fit_quality_model, keep_good, quality_score
from footfall.llm.queries import is_held_out, quality_scores
from tests.comparing import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
    read_parquet_rows,
)
from tests.rows import make_df

# Synthetic, deliberately corrupted text.
JUNK_TEXTS = [generate_text(seed, 80).replace(" ", "$$$ ") for seed in range(20)]
CLEAN_TEXTS = [generate_text(seed, 80) for seed in range(20, 40)]


@pytest.fixture(scope="module")
def network():
    chunked_texts = [
        split_into_chunks(text.encode()) for text in JUNK_TEXTS + CLEAN_TEXTS
    ]
    return train(
        chunked_texts, [0] * len(JUNK_TEXTS) + [1] * len(CLEAN_TEXTS), steps=60
    )


def test_gradient_matches_finite_differences(network):
    network_fp64 = network._make(weights.astype(float) for weights in network)
    chunks = split_into_chunks(CLEAN_TEXTS[0].encode())
    rng = np.random.default_rng(0)
    for name, gradient in (
        compute_gradient(network_fp64, [chunks], np.array([0]))._asdict().items()
    ):
        step = rng.normal(0, 1e-7, gradient.shape)
        net_plus, net_minus = (
            network_fp64._replace(**{name: getattr(network_fp64, name) + s})
            for s in (step, -step)
        )
        loss_delta = (
            np.log(
                (1 - probability(net_minus, chunks))
                / (1 - probability(net_plus, chunks))
            )
            / 2
        )
        assert loss_delta == pytest.approx((gradient * step).sum(), rel=1e-3)


def test_suffix_of_long_text_affects_score(network):
    prefix = " ".join(CLEAN_TEXTS)
    texts = prefix, prefix + JUNK_TEXTS[0][:20], prefix + " ".join(JUNK_TEXTS * 10)
    clean_score, short_junk_score, long_junk_score = (
        probability(network, split_into_chunks(text.encode())) for text in texts
    )
    assert clean_score > short_junk_score > 0.7 and long_junk_score < 0.3


def test_predicts_held_out_labels_without_leakage(spark, small_shop, tmp_path):
    flipped_label = when(is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    labels_df = spark.read.parquet(f"{small_shop}/labels.parquet").withColumn(
        "quality", flipped_label
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{small_shop}/documents.parquet").select(
        "doc_id", "text"
    )
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    scores = quality_scores(spark, small_shop).collect()
    assert_rows(quality_scores(spark, str(tmp_path)), scores)

    true_labels = {
        row["doc_id"]: row["quality"] for row in read_parquet_rows(small_shop, "labels")
    }
    for label in (0, 1):
        predictions = [
            r.predicted
            for r in scores
            if r.held_out and true_labels.get(r.doc_id) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_edge_case_rows_and_missing_training_examples(spark, network):
    docs = make_edge_case_documents(spark)
    scores = [score for (score,) in docs.select(quality_score(network)).collect()]
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] and scores[3] == scores[4]
    labels_df = make_df(
        spark, "doc_id long, quality int", [(None, 0), (4, None), (99, 0)]
    )
    filtered_df = keep_good(docs, fit_quality_model(docs, labels_df))
    assert filtered_df.columns == docs.columns and filtered_df.count() == len(
        EDGE_CASE_ROWS
    )
    empty_df = documents(spark, [])
    assert keep_good(empty_df, fit_quality_model(empty_df, labels_df)).collect() == []
