"""Exact near-duplicate matching for buckets that still span several connected components.

Only links between different components matter, so a shingle that occurs in a single component
cannot contribute to one. Counting those shingles prunes, in linear time, the documents that only
share boilerplate. The rest are partitioned into blocks of bounded size. Two blocks are compared
only if they share a bucket. Each comparison is one matrix multiplication and returns the minimum
set of links needed to merge the matching components.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    least,
    max_by,
    pmod,
    xxhash64,
)

from footfall.llm.shingles import intersection_sizes
from footfall.operators.joins import join_dimension

# Target block size and fixed per-document overhead, both measured in shingles.
BLOCK_SHINGLES, _DOCUMENT_OVERHEAD = 2**19, 512


def meets_threshold(overlap, size_a, size_b, threshold: Fraction):
    """Check whether the Jaccard similarity is at least ``threshold``, using integer arithmetic."""
    return (
        overlap * threshold.denominator
        >= (size_a + size_b - overlap) * threshold.numerator
    )


def find_linkable_documents(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the documents that share enough shingles with other components to form a link.

    ``shingle_sets`` has ``node``, ``component`` and ``shingles``. The result has ``node``,
    ``size``, ``shared`` and ``tight``. The combined unshared shingles of two linked documents must
    fit within the mismatch budget that the threshold allows, so at least one of the two uses no
    more than half of that budget. Such documents are flagged as ``tight``.
    """
    postings = shingle_sets.select(
        "node",
        "component",
        F.size("shingles").cast("long").alias("size"),
        explode("shingles").alias("shingle"),
    )
    cross_component_shingles = (
        postings.groupBy("shingle")
        .agg((F.min("component") < F.max("component")).alias("crosses"))
        .where("crosses")
    )
    n_shared = F.size("shared").cast("long")
    size = col("size")
    return (
        join_dimension(postings, cross_component_shingles, "shingle", "left_semi")
        .groupBy("node", "size")
        .agg(collect_list("shingle").alias("shared"))
        .where(meets_threshold(n_shared, size, n_shared, threshold))
        .withColumn("tight", meets_threshold(n_shared, size, size, threshold))
    )


def assign_blocks(
    documents: DataFrame, members: DataFrame, block_shingles: int
) -> DataFrame:
    """Add ``component`` and ``block`` to the result of :func:`find_linkable_documents`.

    ``members`` has ``node``, ``component``, ``bucket``, and the component (``family``) and priority
    (``pull``) of the bucket's anchor. Documents are grouped by their highest-priority anchor
    component, by whether they belong to it, and by ``tight``. Each group is then hash-partitioned
    into blocks.
    """
    anchors = members.groupBy("node", "component").agg(
        max_by("family", "pull").alias("family")
    )
    group_key = xxhash64("family", col("component") == col("family"), "tight")
    keyed_docs = documents.join(anchors, "node").withColumn("kin", group_key)
    group_size = F.sum(F.size("shared") + _DOCUMENT_OVERHEAD)
    block_counts = keyed_docs.groupBy("kin").agg(
        ceil(group_size / block_shingles).alias("parts")
    )
    block_id = xxhash64("kin", pmod(xxhash64("node"), "parts"))
    with_block_counts = join_dimension(keyed_docs, block_counts, "kin")
    return with_block_counts.select(
        *documents.columns, "component", block_id.alias("block")
    )


def _candidate_block_pairs(blocked_docs: DataFrame, members: DataFrame) -> DataFrame:
    """Return the block pairs that may contain a link.

    A link joins two different components, so at least one must differ from the anchor's component.
    """
    bucket_blocks = (
        members.join(blocked_docs.select("node", "block", "tight"), "node")
        .groupBy("bucket", "block")
        .agg(
            F.max(col("component") != col("family")).alias("strays"),
            F.max("tight").alias("tight"),
        )
    )
    return (
        bucket_blocks.where("strays")
        .alias("a")
        .join(bucket_blocks.alias("b"), "bucket")
        .where(col("a.tight") | col("b.tight"))
        .select(least("a.block", "b.block"), greatest("a.block", "b.block"))
        .toDF("left", "right")
        .distinct()
    )


def _spanning_forest(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray
) -> list[dict]:
    """Build a spanning forest over components ``left`` and ``right`` from document adjacency."""
    labels, links = np.concatenate([left, right]), []
    for row in np.flatnonzero(adjacency.any(axis=1)):
        label, neighbor_labels = labels[row], labels[len(left) :][adjacency[row]]
        if len(labels_to_merge := np.unique(neighbor_labels[neighbor_labels != label])):
            links += [{"a": label, "b": other} for other in labels_to_merge]
            labels[np.isin(labels, labels_to_merge)] = label
    return links


def find_cross_component_links(
    blocked_docs: DataFrame, members: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return links ``a``, ``b`` connecting all components with near-duplicates in a bucket."""

    def compare_blocks(block_pair: pa.Table) -> pa.Table:
        def get_block(side: str) -> tuple:
            rows = block_pair.filter(
                block_pair["block"].to_numpy() == block_pair[side].to_numpy()
            )
            return tuple(
                rows[column].to_numpy() for column in ("shared", "size", "component")
            )

        (sets_a, sizes_a, components_a), (sets_b, sizes_b, components_b) = get_block(
            "left"
        ), get_block("right")
        adjacency = meets_threshold(
            intersection_sizes(sets_a, sets_b), sizes_a[:, None], sizes_b, threshold
        )
        links = _spanning_forest(adjacency, components_a, components_b)
        return pa.Table.from_pylist(
            links, pa.schema({"a": pa.int64(), "b": pa.int64()})
        )

    block_ids = explode(array_distinct(array("left", "right")))
    return (
        _candidate_block_pairs(blocked_docs, members)
        .withColumn("block", block_ids)
        .join(blocked_docs.select("block", "component", "size", "shared"), "block")
        .groupBy("left", "right")
        .applyInArrow(compare_blocks, "a long, b long")
    )
