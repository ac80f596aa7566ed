"""Resample data sources to match target mixture weights.

Each source's sampling rate is its target size divided by its actual size. A document is emitted
``floor(rate)`` times, plus once more if a uniform hash of its id is below the rate's fractional
part. Only a per-source sum and a lookup join are needed, so even a very large source is
distributed across all tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    get,
    least,
    lit,
    map_from_arrays,
    regexp_count,
    sha2,
    spark_partition_id,
    struct,
    try_divide,
    try_element_at,
    when,
)

from footfall.llm.frames import (
    broadcast_if_small,
    literal_array,
    null_to_empty,
    unique_column_name,
    uniform_hash,
)
from footfall.operators.ranking import with_row_number
from footfall.workspace import ScratchSpace, materialize

Weights = Sequence[float] | Mapping[str | None, float]


def word_count() -> Column:
    """Count the words in a document's text, splitting on ASCII whitespace."""
    return regexp_count(null_to_empty(), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def _with_weight(
    sources: DataFrame, weights: Weights, scratch: ScratchSpace
) -> DataFrame:
    if isinstance(weights, Mapping):
        named_weights = {
            name: weight for name, weight in weights.items() if name is not None
        }
        weight_map = map_from_arrays(
            literal_array(list(named_weights), "string"),
            literal_array(list(named_weights.values()), "double"),
        )
        weight = when(col("source").isNull(), weights.get(None, 0.0)).otherwise(
            coalesce(try_element_at(weight_map, col("source")), lit(0.0))
        )
    else:
        order = asc_nulls_last("source")
        partitioned = sources.repartitionByRange(order).withColumn(
            "part", spark_partition_id()
        )
        sources = with_row_number(scratch.table(partitioned), [], col("part"), [order])
        weight_index = ((col("number") - 1) % len(weights)).cast("int")
        weight = get(literal_array(weights, "double"), weight_index)
    return sources.select("source", "source_size", weight.alias("weight"))


def _solve_size_per_weight(sources: DataFrame, cap: Column, budget: float) -> float:
    """Find the scale at which ``min(cap, scale * weight)`` sums to the budget or hits every cap.

    Uses water-filling: each iteration redistributes the excess from capped sources to the others,
    which may cause more sources to reach their caps.
    """
    scale = 0.0
    while True:
        is_uncapped = col("weight") * scale < cap
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(~is_uncapped, cap).otherwise(0.0)),
            F.sum(when(is_uncapped, col("weight"))),
        ).first()
        next_scale = (
            (budget * total_size - capped_size) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return scale
        scale = next_scale


def compute_sampling_rates(
    documents: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_rate: float = 2.0,
    size: Column | None = None,
) -> DataFrame:
    """Return one row per ``source`` with its ``source_size``, ``weight``, ``target`` and ``rate``.

    A total of ``budget`` times the corpus size is allocated to the sources by weight. Each target
    is capped at ``max_rate`` times its source's size, and the excess is redistributed to the other
    sources. ``weights`` is either a mapping from source to weight (0 if missing) or a sequence that
    is cycled over the sources in code point order. ``size`` defaults to :func:`word_count`.

    Null is treated as its own source and sorts last. A null text or size counts as 0, and a source
    of size 0 has a target and rate of 0. Duplicate rows are all counted. Empty input returns no
    rows.
    """
    size = coalesce(word_count() if size is None else size, lit(0))
    cap = col("source_size") * float(max_rate)
    with ScratchSpace() as scratch:
        sources = scratch.table(
            documents.groupBy("source").agg(F.sum(size).alias("source_size"))
        )
        sources = scratch.table(_with_weight(sources, weights, scratch))
        target = least(
            cap, col("weight") * _solve_size_per_weight(sources, cap, budget)
        )
        rate = coalesce(try_divide(target, col("source_size")), lit(0.0))
        return materialize(sources.withColumns({"target": target, "rate": rate}))


def with_copy_counts(
    documents: DataFrame, rates: DataFrame, seed: int = 0
) -> DataFrame:
    """Add each document's number of ``copies`` and its source's ``source_size`` and ``target``.

    Existing columns with those names are overwritten. Sampling depends only on ``seed`` and
    ``doc_id``, so it is deterministic, and rows with the same id (including null) get the same
    random value.
    """
    key_col = unique_column_name(documents, "_source")
    plan_col = unique_column_name(documents, "_plan")
    source_key = coalesce(sha2("source", 256), lit(""))
    rate_lookup = rates.select(
        source_key.alias(key_col),
        struct("source_size", "target", "rate").alias(plan_col),
    )
    rate = col(plan_col)["rate"]
    has_extra_copy = uniform_hash(lit(seed), col("doc_id")) < rate - floor(rate)
    new_columns = {
        "source_size": col(plan_col)["source_size"],
        "target": col(plan_col)["target"],
        "copies": (floor(rate) + has_extra_copy.cast("int")).cast("int"),
    }
    joined = documents.withColumn(key_col, source_key).join(
        broadcast_if_small(rate_lookup), key_col
    )
    return joined.withColumns(new_columns).drop(key_col, plan_col)


def mix_sources(
    documents: DataFrame, weights: Weights, seed: int = 0, **options
) -> DataFrame:
    """Resample the corpus, emitting each row unchanged per its :func:`with_copy_counts` count.

    ``options`` are passed to :func:`compute_sampling_rates`.
    """
    rates = compute_sampling_rates(documents, weights, **options)
    packed = documents.select("doc_id", "source", struct("*").alias("row"))
    copies = explode(array_repeat(lit(0), col("copies")))
    return with_copy_counts(packed, rates, seed).select("row", copies).select("row.*")
