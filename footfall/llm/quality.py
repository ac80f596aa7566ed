"""Quality filtering with a byte-level convolutional network.

The network is trained on a bounded sample of labelled documents. Its few thousand weights are
serialized into the UDF closure, so each full text is scored map-side without a shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from footfall.llm.byte_network import (
    CHUNK_BYTES,
    Network,
    split_into_chunks,
    probability,
    train,
)
from footfall.llm.frames import null_to_empty, text_udf

ACCEPT_THRESHOLD = 0.3


def _sample_chunks(max_chunks: int) -> Column:
    @text_udf("binary")
    def sample_evenly(texts: pa.Array) -> pa.Array:
        samples = []
        for text in texts:
            chunks = split_into_chunks(text.as_buffer())
            indices = np.linspace(
                0, len(chunks) - 1, min(len(chunks), max_chunks)
            ).astype(int)
            samples.append(chunks[indices].tobytes())
        return pa.array(samples, pa.binary())

    return sample_evenly(null_to_empty())


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 6_000,
    max_chunks: int = 12,
) -> Network:
    """Train a classifier to predict ``labels.quality`` from document text alone.

    The training set has up to ``max_examples`` documents, sampled by a hash of their id, with up to
    ``max_chunks`` evenly spaced chunks from each (at most 37 MB with the defaults). Neither the
    sample nor the trained network depends on row order or partitioning.

    Rows with a null id or label are ignored. If an id is duplicated, its lowest label and one of
    its documents are used. With no training examples, every text scores 0.5 and is accepted.
    """
    sampled_labels = (
        labels.where(col("quality").isNotNull())
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = sorted(
        documents.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select("doc_id", "quality", _sample_chunks(max_chunks).alias("chunks"))
        .groupBy("doc_id", "quality")
        .agg(F.min("chunks").alias("chunks"))
        .collect()
    )
    chunked_texts = [
        np.frombuffer(row.chunks, np.int16).reshape(-1, CHUNK_BYTES) for row in examples
    ]
    return train(chunked_texts, [row.quality for row in examples])


def quality_score(network: Network) -> Column:
    """Return the predicted probability that a document's ``text`` is high quality.

    The score depends only on the text, so identical texts get identical scores. Null is scored as
    an empty string. Long texts are scored in full, in small batches of chunks.
    """

    @text_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        scores = [
            probability(network, split_into_chunks(text.as_buffer())) for text in texts
        ]
        return pa.array(scores, pa.float64())

    return score_texts(null_to_empty())


def keep_good(
    documents: DataFrame, network: Network, threshold: float = ACCEPT_THRESHOLD
) -> DataFrame:
    """Filter to rows scoring at least ``threshold``, preserving all columns and duplicate rows."""
    return documents.where(quality_score(network) >= threshold)
