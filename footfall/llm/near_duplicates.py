"""Cluster near-duplicate documents using locality-sensitive hashing (LSH) on SetSketch registers.

1. Each text is sketched map-side. Documents with identical shingle sets collapse into one *node*.
2. Nodes that match on a band of registers share an LSH bucket. The bucket's *anchor* is the member
   with the most collisions across all buckets, which for a set of edited copies is the original.
3. Each member is paired only with the anchor. Candidate pairs that pass a likelihood-ratio test on
   their registers are verified on their full shingle sets. The connected components of the
   resulting edges form the clusters.
4. If a bucket's non-anchor members still span several clusters, :mod:`footfall.llm.crowded_buckets`
   finds the exact edges between them. Buckets are never truncated or expanded into all pairs.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    substring,
    xxhash64,
)
from xxhash import xxh3_128_digest

from footfall.llm import crowded_buckets
from footfall.llm.crowded_buckets import BLOCK_SHINGLES, meets_threshold
from footfall.llm.frames import (
    broadcast_if_small,
    join_by_row_key,
    null_to_empty,
    row_key,
    text_udf,
)
from footfall.llm.set_sketch import (
    NUM_REGISTERS,
    JointLikelihood,
    choose_band_width,
    sketch,
)
from footfall.llm.shingles import shingle_sets
from footfall.operators.components import find_component_roots
from footfall.operators.joins import join_dimension
from footfall.workspace import ScratchSpace, materialize

_SKETCH_TYPE = pa.struct(
    {"digest": pa.binary(), "size": pa.int64(), "registers": pa.binary()}
)


def sketch_documents(documents: DataFrame, shingle_words: int = 5) -> DataFrame:
    """Return each row's ``key`` and its shingle set's ``digest``, ``size`` and ``registers``."""

    @text_udf("digest binary, size long, registers binary")
    def sketch_texts(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, shingle_words)
        rows = [
            (xxh3_128_digest(hashes.tobytes()), len(hashes), sketch(hashes).tobytes())
            for hashes in sets
        ]
        return pa.array(rows, _SKETCH_TYPE)

    sketches = documents.select(
        row_key().alias("key"), sketch_texts(null_to_empty()).alias("sketch")
    )
    return sketches.select("key", "sketch.*")


def _with_root(
    df: DataFrame, roots: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Set ``output_col`` to the component root of ``node_col``, defaulting to the node itself."""
    joined = df.join(roots.toDF(node_col, "root"), node_col, "left")
    return joined.withColumn(output_col, coalesce("root", node_col)).drop("root")


def _join_pair_endpoints(
    pairs: DataFrame, nodes: DataFrame, *columns: str
) -> DataFrame:
    for side in "ab":
        aliased = (col(column).alias(f"{column}_{side}") for column in columns)
        pairs = pairs.join(nodes.select(col("node").alias(side), *aliased), side)
    return pairs


@dataclass
class _LinkSearch:
    """Similarity search over ``nodes`` (columns ``node``, ``key``, ``size`` and ``registers``)."""

    documents: DataFrame
    nodes: DataFrame
    threshold: Fraction
    shingle_words: int
    miss_rate: float
    scratch: ScratchSpace

    def spokes(self) -> DataFrame:
        """Return each ``bucket``'s non-anchor nodes with its ``anchor`` and member ``count``."""
        band_width = choose_band_width(float(self.threshold), self.miss_rate)
        band_starts = range(1, NUM_REGISTERS - band_width + 2, band_width)
        bands = [
            xxhash64(lit(start), substring("registers", start, band_width))
            for start in band_starts
        ]
        bucketed = self.nodes.select("node", explode(array(*bands)).alias("bucket"))
        shared_buckets = self.scratch.table(
            bucketed.groupBy("bucket").count().where(col("count") > 1)
        )
        members = self.scratch.table(
            bucketed.join(broadcast_if_small(shared_buckets), "bucket")
        )
        # A node has one bucket per band, so the collect_list size is bounded.
        collision_counts = (
            members.groupBy("node")
            .agg(
                F.sum(col("count") - 1).alias("pull"),
                collect_list("bucket").alias("buckets"),
            )
            .withColumn("bucket", explode("buckets"))
        )
        anchors = collision_counts.groupBy("bucket").agg(
            F.max(struct("pull", "node")).alias("best")
        )
        anchors = anchors.select(
            "bucket", "best.pull", col("best.node").alias("anchor")
        )
        return self.scratch.table(
            join_dimension(members, anchors, "bucket").where("node != anchor")
        )

    def _texts(self, df: DataFrame) -> DataFrame:
        """Deduplicate ``df`` and look up the ``text`` of each ``node``."""
        keys = self.scratch.table(
            df.distinct().join(self.nodes.select("node", "key"), "node")
        )
        texts = self.documents.select(row_key().alias("key"), "text")
        return (
            texts.join(broadcast_if_small(keys), "key")
            .drop("key")
            .dropDuplicates(["node"])
        )

    def plausible(self, pairs: DataFrame) -> DataFrame:
        """Return the candidate pairs (``a``, ``b``) that pass the size and likelihood filters."""
        similarity = float(self.threshold)
        miss_rate = self.miss_rate

        @arrow_udf("boolean")
        def is_candidate(
            a: pa.Array, b: pa.Array, size_a: pa.Array, size_b: pa.Array
        ) -> pa.Array:
            buffers = (
                np.frombuffer(b"".join(side.to_pylist()), np.uint8) for side in (a, b)
            )
            registers = (buffer.reshape(-1, NUM_REGISTERS) for buffer in buffers)
            likelihood = JointLikelihood(
                *registers, size_a.to_numpy(), size_b.to_numpy()
            )
            return pa.array(likelihood.may_reach(similarity, miss_rate))

        sizes = col("size_a"), col("size_b")
        return self.scratch.table(
            _join_pair_endpoints(pairs, self.nodes, "size", "registers")
            .where(meets_threshold(least(*sizes), *sizes, self.threshold))
            .where(is_candidate("registers_a", "registers_b", *sizes))
            .select("a", "b")
        )

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs (``a``, ``b``) whose exact Jaccard similarity meets the threshold."""
        threshold = self.threshold
        shingle_words = self.shingle_words

        @text_udf("boolean")
        def is_near_duplicate(texts_a: pa.Array, texts_b: pa.Array) -> pa.Array:
            matches = [
                meets_threshold(
                    len(np.intersect1d(a, b, assume_unique=True)),
                    len(a),
                    len(b),
                    threshold,
                )
                for a, b in zip(
                    shingle_sets(texts_a, shingle_words),
                    shingle_sets(texts_b, shingle_words),
                )
            ]
            return pa.array(matches, pa.bool_())

        endpoints = pairs.select(explode(array("a", "b")).alias("node"))
        texts = self.scratch.table(self._texts(endpoints))
        return _join_pair_endpoints(pairs, texts, "text").where(
            is_near_duplicate("text_a", "text_b")
        )

    def _crowded_members(self, non_anchors: DataFrame, roots: DataFrame) -> DataFrame:
        """Return the non-anchor members of buckets where those members span multiple components."""
        members = _with_root(
            non_anchors.where(col("count") > 2), roots, "node", "component"
        )
        members = _with_root(members, roots, "anchor", "family")
        mixed_buckets = (
            members.groupBy("bucket")
            .agg((F.min("component") < F.max("component")).alias("mixed"))
            .where("mixed")
        )
        return self.scratch.table(
            join_dimension(members, mixed_buckets, "bucket", "left_semi")
        )

    def remaining_links(
        self, non_anchors: DataFrame, roots: DataFrame, block_shingles: int
    ) -> DataFrame | None:
        """Return cross-component edges missed by the anchor pass, or None if none are possible."""
        shingle_words = self.shingle_words

        @text_udf("array<long>")
        def shingle_texts(texts: pa.Array) -> pa.Array:
            return pa.array(
                list(shingle_sets(texts, shingle_words)), pa.list_(pa.int64())
            )

        members = self._crowded_members(non_anchors, roots)
        if members.isEmpty():
            return None
        texts = self._texts(members.select("node", "component"))
        shingled = self.scratch.table(
            texts.withColumn("shingles", shingle_texts("text")).drop("text")
        )
        candidates = self.scratch.table(
            crowded_buckets.find_linkable_documents(shingled, self.threshold)
        )
        if candidates.isEmpty():
            return None
        blocks = self.scratch.table(
            crowded_buckets.assign_blocks(candidates, members, block_shingles)
        )
        return crowded_buckets.find_cross_component_links(
            blocks, members, self.threshold
        )

    def components(self, block_shingles: int) -> DataFrame:
        """Return ``nodes`` with each node's connected ``component``."""
        non_anchors = self.spokes()
        pairs = self.plausible(
            non_anchors.select("anchor", "node").toDF("a", "b").distinct()
        )
        roots = broadcast_if_small(find_component_roots(self.verified(pairs)))
        nodes = _with_root(self.nodes, roots, "node", "component")
        if (edges := self.remaining_links(non_anchors, roots, block_shingles)) is None:
            return nodes
        return _with_root(nodes, find_component_roots(edges), "component", "component")


def find_duplicate_clusters(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-5,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``key``, ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Two documents share an edge if the Jaccard similarity of their shingle sets is at least
    ``threshold``. ``component_id`` is the smallest id in the connected component, and ``kept``
    flags the document with that id. Every edge is verified exactly. LSH banding and the likelihood
    test each have a false negative rate below ``miss_rate`` for pairs exactly at the threshold,
    and a much lower one for more similar pairs.

    Null, empty and blank texts have no shingles and no edges. Long texts are not truncated. Each
    row is compared using its own text, so ids need not be unique, and duplicate rows get identical
    results. ``component_id`` is null only if every id in the cluster is null. Other columns are
    ignored, and empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    exact_threshold = Fraction(threshold).limit_denominator(10_000)
    with ScratchSpace() as scratch:
        sketches = scratch.table(sketch_documents(documents, shingle_words))
        nodes = scratch.table(
            sketches.where(col("size") > 0)
            .groupBy("digest", "size", "registers")
            .agg(F.min("key").alias("key"), F.min("key.doc_id").alias("lowest_id"))
            .withColumn("node", monotonically_increasing_id())
        )
        search = _LinkSearch(
            documents, nodes, exact_threshold, shingle_words, miss_rate, scratch
        )
        nodes = search.components(block_shingles).select(
            "digest", "component", "lowest_id"
        )
        cluster_ids = nodes.groupBy("component").agg(F.min("lowest_id").alias("name"))
        component_id = coalesce("name", "key.doc_id")
        return materialize(
            sketches.join(
                join_dimension(nodes, cluster_ids, "component"), "digest", "left"
            ).select(
                "key",
                "key.doc_id",
                col("size").alias("n_shingles"),
                component_id.alias("component_id"),
                component_id.eqNullSafe(col("key.doc_id")).alias("kept"),
            )
        )


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Keep one unchanged row per cluster from :func:`find_duplicate_clusters`.

    Exact duplicates of the retained row are dropped too. Rows with no words belong to no cluster
    and are all retained.
    """
    clusters = find_duplicate_clusters(documents, **options).where(
        col("n_shingles") > 0
    )
    duplicate_keys = materialize(
        clusters.groupBy("key", "kept").count().where("NOT kept OR count > 1")
    )
    unique_rows = join_by_row_key(documents, duplicate_keys, "left_anti")
    keys_to_dedupe = duplicate_keys.where("kept")
    if keys_to_dedupe.isEmpty():
        return unique_rows
    exact_duplicates = join_by_row_key(documents, keys_to_dedupe, "left_semi")
    return unique_rows.union(exact_duplicates.dropDuplicates(["doc_id", "text"]))
