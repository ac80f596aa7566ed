"""Connected components.

The large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond",
2014) flatten long chains in few passes. Each is an aggregation and a join, so the neighbours of a
high-degree node are never collected in one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    posexplode,
    when,
)

from footfall.operators.joins import join_dimension
from footfall.workspace import ScratchSpace, materialize


def _min_neighbours(edges: DataFrame, key_alias: str) -> DataFrame:
    return edges.groupBy(col("high").alias(key_alias)).agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    return join_dimension(edges, _min_neighbours(edges, "low"), "low", "left").select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    non_min_neighbour = when(col("low") != col("lowest"), col("low"))
    return join_dimension(edges, _min_neighbours(edges, "high"), "high").select(
        coalesce(non_min_neighbour, "high").alias("high"), col("lowest").alias("low")
    )


def _get_pending_steps(edges: DataFrame) -> list[Callable[[DataFrame], DataFrame]]:
    """Return the steps that would still change an edge, or none once every component is a star."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.sum("is_high").alias("lower"), count("*").alias("all")
    )
    num_intermediate, num_multi_parent = degrees.agg(
        count_if(col("lower").between(1, col("all") - 1)), count_if(col("lower") > 1)
    ).first()
    return [_large_star] * bool(num_intermediate) + [_small_star] * bool(
        num_multi_parent
    )


def find_component_roots(links: DataFrame) -> DataFrame:
    """Return a materialized table mapping each non-root ``node`` to its ``component``, the
    smallest node reachable from it.

    ``links`` has columns ``a`` and ``b``.
    """
    edges = links.where(col("a") != col("b")).select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    with ScratchSpace() as scratch:
        edges = scratch.table(edges.distinct())
        while steps := _get_pending_steps(edges):
            for step in steps:
                edges = scratch.table(step(edges).distinct())
        return materialize(edges.toDF("node", "component"))


def connected_components(links: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with its ``component`` and the component's ``size``.

    ``links`` has columns ``a`` and ``b``. A component is labelled by its smallest node.
    """
    leaves = find_component_roots(links)
    sizes = leaves.groupBy("component").agg((count("*") + 1).alias("size"))
    roots = sizes.select(col("component").alias("node"), "component", "size")
    return roots.unionByName(join_dimension(leaves, sizes, "component"))
