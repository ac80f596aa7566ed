"""Column expressions and join helpers shared by the corpus operators."""

from __future__ import annotations

import json
import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    from_json,
    get,
    lit,
    sequence,
    shiftrightunsigned,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

MAX_BROADCAST_ROWS = 250_000
BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_SIZE = "2m"


def text_udf(return_type: str) -> Callable:
    """Return an ``arrow_udf`` decorator for functions that process full document texts.

    Spark's default batch of 10,000 documents takes tens of megabytes and is copied several times
    off-heap. This sets a small Arrow batch size in bytes, unless the session already has one.
    """
    conf = SparkSession.active().conf
    if conf.get(BATCH_SIZE_SETTING, None) is None:
        conf.set(BATCH_SIZE_SETTING, BATCH_SIZE)
    return arrow_udf(returnType=return_type)


def null_to_empty(name: str = "text") -> Column:
    """Return the named column with nulls replaced by the empty string."""
    return coalesce(col(name), lit(""))


def ascii_lower(text: Column, separators: str = "") -> Column:
    """Lowercase A-Z in ``text`` and replace each character in ``separators`` with a space."""
    return translate(
        text,
        string.ascii_uppercase + separators,
        string.ascii_lowercase + " " * len(separators),
    )


def row_key() -> Column:
    """Return a compact document join key that works even with null or duplicate ids."""
    return struct("doc_id", xxhash64(null_to_empty()).alias("text_hash"))


def uniform_hash(*values: Column) -> Column:
    """Hash ``values`` to a deterministic, uniformly distributed number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*values), 11) / float(2**53)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if array functions reuse it."""
    return transform(F.array(value), body)[0]


def slice_array(array: Column, start: Column, stop: Column) -> Column:
    """Return ``array[start:stop]``, which must be non-empty. Cost is independent of array size."""
    return transform(sequence(start, stop - 1), lambda index: get(array, index))


def literal_array(values: Sequence, element_type: str) -> Column:
    """Build a constant array that is a single node in the query plan, regardless of its length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def range_index(value: Column, bounds: Sequence, element_type: str) -> Column:
    """Count the sorted ``bounds`` that are less than or equal to ``value``, using binary search."""
    bounds_array = literal_array(bounds, element_type)
    steps = [2**power for power in reversed(range(len(bounds).bit_length()))]

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(bounds_array, index + step - 1) <= value, index + step
        ).otherwise(index)

    return aggregate(literal_array(steps, "int"), lit(0), advance)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``max_rows`` rows.

    ``df`` should be materialized and have narrow, fixed-width rows. Larger tables fall back to a
    shuffle join, where adaptive query execution handles skewed keys.
    """
    return broadcast(df) if df.count() <= max_rows else df


def join_by_row_key(documents: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi-join or anti-join ``documents`` to the ``key`` column of a materialized table."""
    key_col = unique_column_name(documents, "_key")
    lookup_df = broadcast_if_small(keys.select(col("key").alias(key_col)))
    return (
        documents.withColumn(key_col, row_key())
        .join(lookup_df, key_col, how)
        .drop(key_col)
    )
