"""Build size-balanced shards by range partitioning on sampled split points.

The key space is split into many ranges per shard at the quantiles of a size-weighted sample. Exact
range sizes are then computed, and oversized ranges are resampled and split again. Each shard is a
contiguous sequence of ranges. Ranges are sorted independently, so no task holds an entire shard.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat,
    count,
    get,
    greatest,
    lit,
    lpad,
    octet_length,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from footfall.llm.frames import (
    literal_array,
    null_to_empty,
    range_index,
    unique_column_name,
    uniform_hash,
)
from footfall.operators.ranking import with_row_number
from footfall.workspace import ScratchSpace, materialize

# Split thresholds for multi-key and single-key ranges, as multiples of the target range size.
_OVERFULL, _OVERFULL_KEY = 2, 8
_TIEBREAK_DIGITS = 16
# Rows with the same key and tiebreaker can't be split into separate ranges. Above this count, they
# are numbered per partition to avoid skew.
_EQUAL_ROWS_PER_TASK = 10_000


class _KeyRange(NamedTuple):
    number: int
    size: int
    rows: int
    first: str
    last: str

    @property
    def has_one_key(self) -> bool:
        return _key_from_position(self.first) == _key_from_position(self.last)

    @property
    def is_flood(self) -> bool:
        return self.first == self.last and self.rows > _EQUAL_ROWS_PER_TASK

    def is_overfull(self, target_size: float) -> bool:
        max_ratio = _OVERFULL_KEY if self.has_one_key else _OVERFULL
        return self.size > max_ratio * target_size and self.first != self.last


def _position(key: Column, tiebreaker: Column) -> Column:
    """Build a composite sort key that orders by ``key``, then by a hash of ``tiebreaker``."""
    suffix = lpad(F.hex(xxhash64(tiebreaker)), _TIEBREAK_DIGITS, "0")
    return concat(coalesce(key.cast("string"), lit("")), lit("\0"), suffix)


def _key_from_position(position: str) -> str:
    return position[: -_TIEBREAK_DIGITS - 1]


def _with_range(positions: DataFrame, split_points: list[str]) -> DataFrame:
    return positions.withColumn(
        "range", range_index(col("position"), split_points, "string")
    )


def _collect_range_stats(
    positions: DataFrame, split_points: list[str]
) -> list[_KeyRange]:
    aggregates = F.sum("size"), count("*"), F.min("position"), F.max("position")
    range_stats = _with_range(positions, split_points).groupBy("range").agg(*aggregates)
    return sorted(_KeyRange(*row) for row in range_stats.collect())


def _quantile_cuts(weights: Counter, target_size: float) -> Iterator[str]:
    current_size = 0.0
    for split_key, weight in sorted(weights.items()):
        if current_size + weight > target_size:
            yield split_key
            current_size = 0.0
        current_size += weight
        if weight > target_size:
            yield split_key + "\1"
            current_size = 0.0


def _split_overfull_ranges(
    positions: DataFrame,
    split_points: list[str],
    oversized: list[_KeyRange],
    target_size: float,
    num_samples: int,
) -> Iterator[str]:
    """Yield at least one new split point within each oversized range."""
    interval = target_size / num_samples
    sampled = positions.where(
        uniform_hash(col("position"), lit(len(split_points))) * interval < col("size")
    )
    sample_weights = (
        _with_range(sampled, split_points)
        .where(
            array_contains(
                literal_array([r.number for r in oversized], "int"), col("range")
            )
        )
        .groupBy("range", "position")
        .agg(F.sum(greatest("size", lit(interval))))
    )
    samples_by_range = defaultdict(list)
    for range_id, position, weight in sample_weights.collect():
        samples_by_range[range_id].append((position, weight))
    for key_range in oversized:
        to_split_key = str if key_range.has_one_key else _key_from_position
        weights = Counter()
        for position, weight in samples_by_range[key_range.number]:
            weights[to_split_key(position)] += weight
        new_points = [
            p
            for p in _quantile_cuts(weights, target_size)
            if key_range.first < p <= key_range.last
        ]
        yield from new_points or [to_split_key(key_range.last)]


def _assign_ranges_to_shards(
    ranges: list[_KeyRange], num_ranges: int, num_shards: int
) -> tuple[list[int], list[int]]:
    """Return, per range id, the shard containing the range's midpoint and its first slot there."""
    shard_ids = [0] * num_ranges
    slot_offsets = [0] * num_ranges
    rows_per_shard = Counter()
    cumulative_size = 0
    total_size = sum(r.size for r in ranges)
    for key_range in ranges:
        shard = (2 * cumulative_size + key_range.size) * num_shards // (2 * total_size)
        shard_ids[key_range.number], slot_offsets[key_range.number] = (
            shard,
            rows_per_shard[shard],
        )
        rows_per_shard[shard] += key_range.rows
        cumulative_size += key_range.size
    return shard_ids, slot_offsets


def _with_index_in_range(
    df: DataFrame,
    position_col: str,
    range_col: str,
    index_col: str,
    skewed_ids: list[int],
) -> DataFrame:
    """Add ``index_col``, the zero-based index of each row within its range.

    Rows in a skewed range all share one position and need no sorting. They are numbered per
    partition and offset by the row counts of the preceding partitions. The partitions are
    materialized first so that the numbering is stable across task retries.
    """
    sorted_index = (
        row_number().over(Window.partitionBy(range_col).orderBy(position_col)) - 1
    )
    if not skewed_ids:
        return df.withColumn(index_col, sorted_index)
    is_skewed = array_contains(literal_array(skewed_ids, "int"), col(range_col))
    skewed_rows = df.where(is_skewed).select(
        range_col, spark_partition_id(), struct("*")
    )
    skewed_rows = materialize(skewed_rows.toDF("range", "part", "row"))
    numbered_rows = with_row_number(skewed_rows, ["range"], col("part"), ["part"])
    non_skewed_rows = df.where(~is_skewed).withColumn(index_col, sorted_index)
    return non_skewed_rows.union(numbered_rows.select("row.*", col("number") - 1))


def text_size() -> Column:
    """Return a document's size in a shard: its UTF-8 byte length plus one for a separator."""
    return octet_length(null_to_empty()).cast("long") + 1


def text_shuffle_key() -> Column:
    """Return a hash key that orders documents pseudo-randomly but co-locates identical texts."""
    return F.hex(xxhash64(null_to_empty()))


def assign_shards(
    records: DataFrame,
    shards: int = 16,
    key: Column | None = None,
    size: Column | None = None,
    tiebreaker_col: str = "doc_id",
    ranges_per_shard: int = 64,
    max_range_size: int = 2**30,
    samples_per_range: int = 16,
) -> DataFrame:
    """Add each record's zero-based ``shard`` and ``slot`` (its row index within the shard).

    Shards and slots are ordered by ``key``, a short string, and shards are balanced by total
    ``size``. These default to :func:`text_shuffle_key` and :func:`text_size`. Records with the same
    key stay together unless they exceed eight times the target range size, in which case they are
    split by ``tiebreaker_col``. The assignment depends only on the row contents. Planning collects
    ``samples_per_range`` sampled keys and one row of statistics per range.

    A null key is treated as an empty string, and sizes that are null or below 1 count as 1. Records
    are never split, so a very large record or a very small table leaves some shards empty. Rows
    with the same key and tiebreaker get consecutive slots. Existing ``shard`` and ``slot`` columns
    are overwritten.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    position = _position(
        text_shuffle_key() if key is None else key, col(tiebreaker_col)
    )
    size = greatest((text_size() if size is None else size).cast("long"), lit(1))
    with ScratchSpace() as scratch:
        positions = scratch.table(
            records.select(position.alias("position"), size.alias("size"))
        )
        split_points: list[str] = []
        ranges = _collect_range_stats(positions, split_points)
        total_size = sum(r.size for r in ranges)
        target_size = min(total_size / (shards * ranges_per_shard), max_range_size)
        while oversized := [r for r in ranges if r.is_overfull(target_size)]:
            new_points = _split_overfull_ranges(
                positions, split_points, oversized, target_size, samples_per_range
            )
            split_points = sorted({*split_points, *new_points})
            ranges = _collect_range_stats(positions, split_points)

    shard_ids, slot_offsets = _assign_ranges_to_shards(
        ranges, len(split_points) + 1, shards
    )
    position_col, range_col, index_col = (
        unique_column_name(records, name) for name in ("_position", "_range", "_index")
    )
    shard_columns = {
        "shard": get(literal_array(shard_ids, "int"), col(range_col)),
        "slot": get(literal_array(slot_offsets, "long"), col(range_col))
        + col(index_col),
    }
    df = records.withColumn(position_col, position)
    df = df.withColumn(
        range_col, range_index(col(position_col), split_points, "string")
    )
    skewed_ids = [r.number for r in ranges if r.is_flood]
    return (
        _with_index_in_range(df, position_col, range_col, index_col, skewed_ids)
        .withColumns(shard_columns)
        .drop(position_col, range_col, index_col)
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of :func:`assign_shards` to a new Parquet table partitioned by shard."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
