"""Window operators for long timelines.

A plain window sends all rows of a key to one task, which a crawler's session or a robot's account
overwhelms. These operators cut each key's timeline into blocks and pass only the rows at the
borders between blocks. Callers first collapse rows of equal position into one weighted row, so a
block's size is bounded by its width and not by the traffic.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    lag,
    lead,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from footfall.functions.numbers import floor_div
from footfall.operators.frames import shuffle_partitions

_PARTS_PER_TASK = 16


def with_lag_lead(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column | None,
    offsets: Mapping[str, int],
) -> DataFrame:
    """Add, under each name of ``offsets``, the ``order`` columns of the row at that distance.

    ``{"previous": -1, "next": 1}`` gives ``lag`` and ``lead`` as structs, null where there is no
    such row. ``block`` must never fall as ``order`` rises. Rows inside a block find their
    neighbours there; only the few at its ends meet those of other blocks in a second window.
    Keys that are known to have few rows need no ``block``, and then no second window.
    """
    position = struct(*order)
    reach = max(abs(offset) for offset in offsets.values())
    # Leading with a hash lets the sort tell blocks apart by its 8-byte prefixes, even in a hot key.
    in_block = Window.partitionBy(xxhash64(*keys, "_block"), *keys, "_block").orderBy(
        *order
    )
    across_blocks = Window.partitionBy(*keys).orderBy("_block", "_number")

    def shifted(offset: int) -> Column:
        return lead(position, offset) if offset > 0 else lag(position, -offset)

    found = {name: shifted(offset) for name, offset in offsets.items()}
    if block is None:
        in_key = Window.partitionBy(*keys).orderBy(*order)
        return rows.withColumns(
            {name: value.over(in_key) for name, value in found.items()}
        )
    bearings = {"_number": row_number(), "_continues": lead(lit(True), reach, False)}
    local = rows.withColumn("_block", block).withColumns(
        {name: value.over(in_block) for name, value in (found | bearings).items()}
    )
    is_inside = (col("_number") > reach) & col("_continues")
    stitched = local.where(~is_inside).withColumns(
        {
            name: coalesce(name, value.over(across_blocks))
            for name, value in found.items()
        }
    )
    return local.where(is_inside).union(stitched).drop("_block", *bearings)


def count_consecutive_pairs(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    value: str,
) -> DataFrame:
    """Partial counts of the ``times`` that each ``value`` directly follows a ``previous`` one.

    A row stands for its ``copies``, which follow one another. A key's first row follows null.
    Unlike :func:`with_neighbours`, this sorts the rows once: the task that sorts a block also
    counts its successions, and passes on one row of it to meet the block before.
    """
    block_hash = xxhash64(*keys, "_block")
    part = pmod(block_hash, _PARTS_PER_TASK * shuffle_partitions(rows.sparkSession))
    in_block = Window.partitionBy(block_hash, "_part", *keys, "_block").orderBy(*order)
    whole_block = in_block.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bearings = {
        "previous": lag(value).over(in_block),
        "_opens": row_number().over(in_block) == 1,
        "_last": F.last(value).over(whole_block),
    }
    border = [when(col("_opens"), col(n)).alias(n) for n in (*keys, "_block", "_last")]
    inside = when(~col("_opens"), col("_part"))
    across_blocks = Window.partitionBy(*keys, inside).orderBy("_block")
    arrivals = struct("previous", col("_rows").alias("times"))
    repeats = struct(col(value).alias("previous"), col("_repeats").alias("times"))
    return (
        rows.withColumn("_block", block)
        .withColumn("_part", part)
        .repartition("_part")
        .withColumns(bearings)
        .groupBy("_part", "_opens", *border, "previous", value)
        .agg(count("*").alias("_rows"), F.sum(col("copies") - 1).alias("_repeats"))
        .withColumn("previous", coalesce("previous", lag("_last").over(across_blocks)))
        .select(value, inline(array(arrivals, repeats)))
        .where(col("times") > 0)
    )


def with_rolling_sum(
    rows: DataFrame,
    keys: Sequence[str],
    position: str,
    amount: str,
    width: int,
    name: str,
) -> DataFrame:
    """Add ``name``: the key's sum of ``amount`` over the ``width`` positions ending at the row's.

    Rows near the end of a block are lent to the next one. The sum is the difference of two running
    sums, because a sliding frame would be summed afresh for every row.
    """
    block_width = 10 * width
    own_block = floor_div(position, block_width)
    last_block = floor_div(col(position) + (width - 1), block_width)
    in_block = Window.partitionBy(*keys, "_block").orderBy(position)
    through_row = F.sum(amount).over(
        in_block.rangeBetween(Window.unboundedPreceding, 0)
    )
    before_frame = F.sum(amount).over(
        in_block.rangeBetween(Window.unboundedPreceding, -width)
    )
    return (
        rows.withColumn("_block", explode(sequence(own_block, last_block)))
        .withColumn(name, through_row - coalesce(before_frame, lit(0)))
        .where(col("_block") == own_block)
        .drop("_block")
    )


def with_run_start(
    spans: DataFrame, keys: Sequence[str], first: str, last: str, max_gap: int
) -> DataFrame:
    """Add the ``run_start`` of each span's run: a chain of spans at most ``max_gap`` apart.

    Events of one slot of width ``max_gap`` always share a run, so callers reduce them to one span
    per slot. A key's rows are then bounded by the length of its timeline.
    """
    timeline = Window.partitionBy(*keys).orderBy(first)
    reached = F.max(last).over(timeline.rowsBetween(Window.unboundedPreceding, -1))
    opens_run = reached.isNull() | (col(first) - reached > max_gap)
    return spans.withColumn("run_start", when(opens_run, col(first))).withColumn(
        "run_start", F.max("run_start").over(timeline)
    )
