"""Community detection with a parallel variant of the Louvain method.

As in Blondel et al., "Fast unfolding of communities in large networks" (2008), nodes move to the
neighbouring community with the highest modularity gain, and communities then become the nodes of a
coarser graph. Here all nodes are updated synchronously. Each sweep skips a quarter of the nodes to
prevent oscillation between neighbours. They are chosen by hash, so the result is deterministic.
"""

from __future__ import annotations

import math
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)

from footfall.functions.numbers import sum_if
from footfall.operators.joins import join_dimension
from footfall.workspace import ScratchSpace, materialize

SWEEPS_PER_LEVEL = 4


def _move_nodes(
    edges: DataFrame, nodes: DataFrame, total_strength: int, seed: int
) -> DataFrame:
    """Move each node active in this sweep to the community with the highest modularity gain."""
    volumes = nodes.groupBy("community").agg(F.sum("strength").alias("volume"))
    self_loops = nodes.select(
        col("node").alias("source"), col("node").alias("target"), lit(0).alias("weight")
    )
    is_self_loop = col("source") == col("target")
    candidates = (
        edges.where(~is_self_loop)
        .unionByName(self_loops)
        .join(
            join_dimension(nodes, volumes, "community").withColumnRenamed(
                "node", "target"
            ),
            "target",
        )
        .groupBy(col("source").alias("node"), "community")
        .agg(
            F.sum("weight").alias("weight"),
            (F.max("volume") - sum_if(is_self_loop, "strength")).alias("others"),
            bool_or(is_self_loop).alias("stays"),
        )
        .where(col("stays") | (pmod(xxhash64("node", lit(seed)), 4) > 0))
    )
    gain = col("weight") - col("strength") / total_strength * col("others")
    best_community = F.max(struct(gain, "stays", xxhash64("community"), "community"))[
        "community"
    ]
    return (
        candidates.join(nodes.select("node", "strength"), "node")
        .groupBy("node", "strength")
        .agg(best_community.alias("community"))
    )


def _merged(edges: DataFrame) -> DataFrame:
    return edges.groupBy("source", "target").agg(F.sum("weight").alias("weight"))


def _relabel(df: DataFrame, column: str, nodes: DataFrame) -> DataFrame:
    labels = nodes.select(col("node").alias(column), col("community").alias("label"))
    return df.join(labels, column).withColumn(column, col("label")).drop("label")


def _init_singleton_communities(
    edges: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, int, float]:
    """Put each node in its own community. Return the nodes, total strength and modularity."""
    nodes = edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("strength"),
        sum_if(col("source") == col("target"), "weight").alias("inside"),
    )
    nodes, metrics = scratch.measured_table(
        nodes,
        total=F.sum("strength"),
        inside=F.sum("inside"),
        squares=F.sum(F.pow("strength", 2)),
    )
    total_strength = metrics["total"] or 0
    modularity = (
        metrics["inside"] / total_strength - metrics["squares"] / total_strength**2
        if total_strength
        else 0.0
    )
    return (
        nodes.select("node", "strength", col("node").alias("community")),
        total_strength,
        modularity,
    )


def find_communities(links: DataFrame, min_gain: float = 0.02) -> DataFrame:
    """Return each ``node`` with its ``strength`` and ``community``, labelled by its smallest node.

    ``links`` has ``source``, ``target`` and an integer ``weight``; direction is ignored. Coarsening
    stops at the first level that raises the modularity by less than ``min_gain``.
    """
    both_directions = array(
        struct("source", "target"),
        struct(col("target").alias("source"), col("source").alias("target")),
    )
    seeds = count()
    with ScratchSpace() as scratch:
        edges = scratch.table(_merged(links.select(inline(both_directions), "weight")))
        nodes, total_strength, modularity = _init_singleton_communities(edges, scratch)
        assignments, prev_modularity = nodes, -math.inf
        while total_strength and modularity - prev_modularity >= min_gain:
            for _ in range(SWEEPS_PER_LEVEL):
                nodes = scratch.table(
                    _move_nodes(edges, nodes, total_strength, next(seeds))
                )
            new_assignments, prev_modularity = (
                _relabel(assignments, "community", nodes),
                modularity,
            )
            community_edges = _relabel(
                _relabel(edges, "source", nodes), "target", nodes
            )
            edges = scratch.table(_merged(community_edges))
            nodes, _, modularity = _init_singleton_communities(edges, scratch)
            if modularity > prev_modularity:
                assignments = new_assignments
        assignments = materialize(assignments)
    labels = assignments.groupBy("community").agg(F.min("node").alias("name"))
    labelled = join_dimension(assignments, labels, "community")
    return labelled.select("node", "strength", col("name").alias("community"))
