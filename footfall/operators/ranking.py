"""Top-k, row numbers and quantiles that avoid sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number, when


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    keep_ties: bool = False,
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their 1-based rank in ``place``.

    Spark limits each group to ``k`` rows before the shuffle, so skewed groups add no extra cost.
    """
    rank_expr = F.rank() if keep_ties else row_number()
    rank = rank_expr.over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).where(col("place") <= k)


def with_row_number(
    df: DataFrame, keys: Sequence[str], block: Column, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's 1-based ``number`` within its group, and the ``group_size``.

    Rows are ordered by ``block``, then ``order_by``. Each block is sorted separately and offset by
    the total size of the preceding blocks. Keys and blocks must not be null; ``df`` is read twice.
    """
    df = df.withColumn("_block", block)
    group_window = Window.partitionBy(*keys)
    block_offsets = df.groupBy(*keys, "_block").agg(count("*").alias("_size"))
    block_offsets = block_offsets.select(
        *keys,
        "_block",
        (F.sum("_size").over(group_window.orderBy("_block")) - col("_size")).alias(
            "_shift"
        ),
        F.sum("_size").over(group_window).alias("group_size"),
    )
    block_row_number = row_number().over(
        Window.partitionBy(*keys, "_block").orderBy(*order_by)
    )
    return (
        df.withColumn("number", block_row_number)
        .join(block_offsets, [*keys, "_block"])
        .withColumn("number", col("number") + col("_shift"))
        .drop("_block", "_shift")
    )


def histogram_quantiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    percentiles: Mapping[str, int],
    *aggregates: Column,
) -> DataFrame:
    """Compute exact weighted percentiles per group.

    Each is the smallest value whose cumulative weight reaches that percentage of the total.
    ``histogram`` has one row per group and value. Any extra ``aggregates`` are computed alongside.
    """
    group_window = Window.partitionBy(*keys)
    cumulative_df = histogram.withColumns(
        {
            "_reached": F.sum(weight_col).over(group_window.orderBy(value_col)),
            "_total": F.sum(weight_col).over(group_window),
        }
    )
    quantiles = (
        F.min(
            when(col("_reached") * 100 >= col("_total") * percentile, col(value_col))
        ).alias(name)
        for name, percentile in percentiles.items()
    )
    return cumulative_df.groupBy(*keys).agg(*aggregates, *quantiles)
