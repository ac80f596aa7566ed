"""Dimension lookups and time-range joins that scale linearly under key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
)

from footfall.functions.numbers import floor_div
from footfall.operators.frames import bounded_shuffle_partitions

_PARTS_PER_TASK = 4

# A dimension up to this size, measured as JSON, takes a small share of each executor's memory.
MAX_BROADCAST_BYTES = 8_000_000


def join_dimension(
    facts: DataFrame, dimension: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join facts to a dimension that was aggregated by the join key.

    Spark broadcasts the dimension if its runtime size allows. Otherwise skew join optimization only
    applies if both sides come straight from a shuffle, so the dimension is rebalanced instead of
    reusing the aggregate's partitioning.
    """
    return facts.join(dimension.hint("rebalance"), on, how)


def join_skewed_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "inner",
    min_width: int = 1,
) -> DataFrame:
    """Run a salted inner or left join with balanced partitions of bounded size, regardless of skew.

    Spark splits a hot key only once it reaches hundreds of compressed megabytes, and sorts it in
    one task until then. Here a first pass over the key column finds the hot keys, at most a few per
    task. Their facts are salted across all tasks, and their dimension rows are replicated per salt.
    ``facts`` should be cheap to recompute and contain only the required columns.
    """
    key_counts = facts.groupBy(key).agg(count("*").alias("_rows"))
    row_count = facts.count()
    num_partitions = max(
        min_width, bounded_shuffle_partitions(facts.sparkSession, row_count)
    )
    max_salts = _PARTS_PER_TASK * num_partitions
    hot_keys = [
        row[0]
        for row in key_counts.where(col("_rows") * max_salts > row_count).collect()
    ]
    num_salts = when(col(key).isin(hot_keys), max_salts).otherwise(1)
    salt = pmod(F.hash(spark_partition_id(), *facts.columns), num_salts)
    join_keys = [key, "_part"]
    salted_facts = facts.withColumn("_part", salt).repartition(
        num_partitions, *join_keys
    )
    replicated_dimension = dimension.withColumn(
        "_part", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_facts.join(
        replicated_dimension.repartition(num_partitions, *join_keys), join_keys, how
    ).drop("_part")


def join_on_low_cardinality_key(
    facts: DataFrame, dimension: DataFrame, key: str
) -> DataFrame:
    """Inner join on a low-cardinality key, such as a day, with partitions of bounded size.

    Shuffling by such a key sends a fixed share of all facts to one task, whatever the partition
    count. So the dimension is measured here, and a small one is broadcast regardless of the
    session's threshold. A larger one falls back to :func:`join_skewed_dimension`. ``dimension``
    should be cheap to recompute.
    """
    size_bytes = (
        dimension.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    )
    if size_bytes > MAX_BROADCAST_BYTES:
        return join_skewed_dimension(facts, dimension, key)
    return facts.join(broadcast(dimension), key)


def as_of_join(
    events: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    time_col: str,
    horizon: int,
    forward: bool = False,
    same_time: bool = True,
) -> DataFrame:
    """Add ``match``: the key's nearest ``lookup`` row at most ``horizon`` before each event, or
    after it if ``forward`` is set.

    ``match`` is a struct of the lookup columns other than ``keys``, or null. Ties on time resolve
    to the smallest struct. Time is bucketed into blocks of one horizon, and each block also gets
    the nearest lookup row of the previous block, so a block holds at most ``horizon`` + 1 lookup
    rows per key. ``events`` should have one row per key and time.
    """
    position = -col(time_col) if forward else col(time_col)
    block = floor_div(position, horizon)
    payload = struct(*(name for name in lookup.columns if name not in keys))
    target_blocks = array(
        struct(block.alias("_block"), position.alias("_position")),
        struct((block + 1).alias("_block"), lit(None).cast("long").alias("_position")),
    )
    candidates = (
        lookup.select("*", inline(target_blocks))
        .groupBy(*keys, "_block", "_position")
        .agg(
            F.min(struct((-position).alias("age"), payload.alias("mark"))).alias(
                "_best"
            )
        )
        .withColumn("_is_event", lit(False))
    )
    bucketed_events = events.withColumns(
        {"_block": block, "_position": position, "_is_event": lit(True)}
    )
    running_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy("_position", asc("_is_event") if same_time else desc("_is_event"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    is_within_horizon = col("_position") + col("_best.age") <= horizon
    return (
        bucketed_events.unionByName(candidates, allowMissingColumns=True)
        .withColumn("_best", F.min("_best").over(running_window))
        .where("_is_event")
        .select(
            *events.columns, when(is_within_horizon, col("_best.mark")).alias("match")
        )
    )


def build_follow_up_coverage(
    follow_ups: DataFrame, keys: Sequence[str], time_col: str, horizon: int
) -> DataFrame:
    """Summarise which times have a follow-up at most ``horizon`` later, per key and ``slot``.

    Slots are one horizon wide. A follow-up covers its own slot ``until`` its time, and the previous
    slot ``since`` one horizon earlier. This turns the range join into a one-to-one equi-join on the
    slot plus :func:`has_follow_up`. To merge summaries, take the maximum ``until`` and the minimum
    ``since``.
    """
    slot = floor_div(time_col, horizon)
    event_time = col(time_col)
    null_time = lit(None).cast("long")
    intervals = array(
        struct(slot.alias("slot"), event_time.alias("until"), null_time.alias("since")),
        struct(
            (slot - 1).alias("slot"),
            null_time.alias("until"),
            (event_time - horizon).alias("since"),
        ),
    )
    return (
        follow_ups.select(*keys, inline(intervals))
        .groupBy(*keys, "slot")
        .agg(F.max("until").alias("until"), F.min("since").alias("since"))
    )


def has_follow_up(time_col: str) -> Column:
    """Return whether a row left-joined to :func:`build_follow_up_coverage` has a follow-up."""
    is_covered = (col(time_col) <= col("until")) | (col(time_col) >= col("since"))
    return coalesce(is_covered, lit(False))
