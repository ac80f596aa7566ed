"""Fixed-point iteration on weighted graphs, as used for PageRank and Markov chains."""

from __future__ import annotations

import math
from itertools import pairwise, product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, pmod, xxhash64

from footfall.functions.numbers import ceil_div
from footfall.operators.frames import rebind_to_session, shuffle_partitions, union_all
from footfall.operators.joins import join_dimension
from footfall.workspace import ScratchSpace, materialize

# An iterate is materialized every few steps, and values are extrapolated after each cycle of iterates.
STEPS_PER_ITERATE = 5
ITERATES_PER_CYCLE = 5

# A high-degree node's links are salted into parts of about this size to spread them across tasks.
LINKS_PER_PART = 500_000

# A task streams its links and holds at most one partial sum per link in memory.
LINKS_PER_TASK = 4_000_000

_ITERATE_COLUMNS = [f"x{i}" for i in range(ITERATES_PER_CYCLE + 1)]


def _choose_num_partitions(spark: SparkSession, links: int) -> int:
    """Return the smallest partition count that keeps the cores busy and fits in memory.

    In every step each task emits one partial sum per target node, so more tasks shuffle more data.
    """
    parallelism = min(
        spark.sparkContext.defaultParallelism, shuffle_partitions(spark, links)
    )
    return max(parallelism, math.ceil(links / LINKS_PER_TASK))


class _PartitionedGraph:
    """A graph whose links are partitioned once and cached, so each step shuffles only node values.

    Each node also has a self-loop row that holds its ``base``.
    """

    def __init__(self, nodes: DataFrame, links: DataFrame, scratch: ScratchSpace):
        self_loops = nodes.select("node", "node", "base").toDF(
            "source", "target", "base"
        )
        edges = union_all([links.select("source", "target", "weight"), self_loops])
        part_counts = edges.groupBy("source").agg(
            ceil_div(count("*"), LINKS_PER_PART).alias("parts")
        )
        edges, metrics = scratch.measured_table(
            join_dimension(edges, part_counts, "source").withColumn(
                "part", pmod(xxhash64("target"), "parts")
            ),
            rows=count("*"),
            split=count_if(col("parts") > 1),
        )
        num_partitions = _choose_num_partitions(nodes.sparkSession, metrics["rows"])
        # Disable AQE: every step has the same plan and data size, so replanning only adds overhead.
        non_adaptive_session = nodes.sparkSession.newSession()
        non_adaptive_session.conf.set("spark.sql.adaptive.enabled", False)
        non_adaptive_session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        self._keys = ["source", "part"] if metrics["split"] else ["source"]
        self._rows = scratch.cached(
            rebind_to_session(non_adaptive_session, edges).repartition(
                num_partitions, *self._keys
            )
        )

    def nodes(self) -> DataFrame:
        """Return each ``node`` with its ``base`` and the number of parts its links are split into."""
        self_loops = self._rows.where(col("base").isNotNull())
        return self_loops.select("source", "parts", "base").toDF(
            "node", "node_parts", "base"
        )

    def leap(self, nodes: DataFrame, start: str, end: str) -> DataFrame:
        """Run ``STEPS_PER_ITERATE`` steps from column ``start`` and add the result as ``end``."""
        values = nodes.select("node", "node_parts", col(start).alias("value"))
        for _ in range(STEPS_PER_ITERATE):
            values = self._step(values)
        return nodes.join(values.select("node", col("value").alias(end)), "node")

    def _step(self, values: DataFrame) -> DataFrame:
        source_values = values.withColumnRenamed("node", "source")
        if "part" in self._keys:
            source_values = source_values.withColumn(
                "part", expr("explode(sequence(0, node_parts - 1))")
            )
        return (
            self._rows.join(source_values.hint("shuffle_hash"), self._keys)
            .groupBy(expr("target AS node"))
            .agg(
                expr("max(parts) FILTER (WHERE base IS NOT NULL) AS node_parts"),
                expr("sum(coalesce(base, weight * value)) AS value"),
            )
        )


def _extrapolate(iterates: DataFrame) -> Column:
    """Combine a cycle's iterates to minimize the residual (reduced rank extrapolation)."""
    deltas = [
        col(next_col) - col(prev_col)
        for prev_col, next_col in pairwise(_ITERATE_COLUMNS)
    ]
    dot_products = (F.sum(a * b) for a, b in product(deltas, repeat=2))
    gram = np.reshape(
        iterates.agg(*dot_products).first(), (ITERATES_PER_CYCLE, ITERATES_PER_CYCLE)
    )
    weights = np.linalg.solve(
        gram + 1e-13 * np.diag(np.diag(gram)), np.ones(ITERATES_PER_CYCLE)
    )
    last_iterate = col(_ITERATE_COLUMNS[-1])
    weighted_cols = zip((weights / weights.sum()).tolist(), _ITERATE_COLUMNS[1:])
    return last_iterate + sum(
        weight * (col(name) - last_iterate) for weight, name in weighted_cols
    )


def solve_fixed_point(
    nodes: DataFrame, links: DataFrame, tolerance: float = 1e-9, max_cycles: int = 200
) -> DataFrame:
    """Solve for each ``node``'s ``value``, equal to its ``base`` plus all incoming contributions.

    Each link contributes ``weight`` times the value of its ``source`` to its ``target``. Iteration
    stops when no value's relative change between iterates exceeds ``tolerance``. Extrapolation is
    disabled if a cycle fails to halve the total change; plain iteration always converges.
    """
    initial_value = col("base")
    previous_change = math.inf
    use_extrapolation = True
    with ScratchSpace() as scratch:
        graph = _PartitionedGraph(nodes, links, scratch)
        iterates = graph.nodes()
        for _ in range(max_cycles):
            iterates = iterates.select(
                "node", "node_parts", initial_value.alias(_ITERATE_COLUMNS[0])
            )
            for prev_col, next_col in pairwise(_ITERATE_COLUMNS):
                change = F.abs(col(next_col) - col(prev_col))
                iterates, metrics = scratch.measured_table(
                    graph.leap(iterates, prev_col, next_col),
                    change=F.sum(change),
                    unsettled=count_if(change > tolerance * F.abs(next_col)),
                )
                if not metrics["unsettled"]:
                    values = iterates.select("node", col(next_col).alias("value"))
                    return materialize(rebind_to_session(nodes.sparkSession, values))
            use_extrapolation = (
                use_extrapolation and metrics["change"] < previous_change / 2
            )
            previous_change = metrics["change"]
            initial_value = (
                _extrapolate(iterates)
                if use_extrapolation
                else col(_ITERATE_COLUMNS[-1])
            )
    raise RuntimeError(f"no fixed point within {max_cycles} cycles")
