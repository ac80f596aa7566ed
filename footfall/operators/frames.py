"""Small helpers for building DataFrames."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, lit
from pyspark.sql.types import StructType

_ROWS_WORTH_A_TASK = 200_000

# Sorting or grouping this many rows of a few hundred bytes takes a small share of executor memory.
ROWS_PER_TASK = 250_000


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can prune joins and unions."""
    columns = (lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(0).select(*columns).limit(0)


def rebind_to_session(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Rebind ``rows`` to another session of the same application, to run with its configuration."""
    return empty_frame(spark, rows.schema).union(rows)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_pushdown_barrier(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column that downstream filters reuse instead of recomputing.

    The optimizer inlines a projected expression into every filter that it pushes down, but it
    can't push a filter on a generator's output below the generator.
    """
    return rows.withColumn(name, explode(array(value)))


def shuffle_partitions(spark: SparkSession, rows: int | None = None) -> int:
    """Return a fixed shuffle partition count for stages that adaptive execution can't size.

    This is the session's setting, or less if the number of ``rows`` is known to be small.
    """
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        num_partitions
        if rows is None
        else min(num_partitions, 2 + rows // _ROWS_WORTH_A_TASK)
    )


def bounded_shuffle_partitions(spark: SparkSession, rows: int) -> int:
    """Return a shuffle partition count that scales with ``rows`` to bound the rows per task.

    Adaptive execution sizes partitions by compressed bytes, a poor estimate of in-memory size.
    """
    min_partitions = min(
        spark.sparkContext.defaultParallelism, shuffle_partitions(spark)
    )
    return max(min_partitions, -(-rows // ROWS_PER_TASK))


def create_bounded_session(spark: SparkSession, rows: int) -> SparkSession:
    """Clone ``spark`` with every shuffle sized by :func:`bounded_shuffle_partitions`."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if session.conf.isModifiable(name):
            session.conf.set(name, value)
    session.conf.set(
        "spark.sql.shuffle.partitions", bounded_shuffle_partitions(spark, rows)
    )
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session
