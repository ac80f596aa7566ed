"""Merge-on-read upserts on plain Parquet.

Each batch writes only changed rows, and readers merge them by key. Changes are compacted into
*runs*, partitioned by day and hash bucket. Compaction is size-tiered: a new run includes earlier
runs only if they are not much larger than itself, so small batches never rewrite a large table and
the number of runs stays low. A lookup reads only recent changes and the partitions for its keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import lru_cache, partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, lit, max_by, pmod, unix_date, xxhash64

from footfall import files
from footfall.operators.frames import union_all
from footfall.operators.joins import join_dimension
from footfall.sinks.folders import AppendTable

_LAYOUT_COLUMNS = _FIRST, _BUCKETS, _DAY, _BUCKET = (
    "first_batch",
    "buckets",
    "epoch_day",
    "bucket",
)


def newest(column: str) -> Column:
    """Return the value from the latest batch (the last-write-wins merge rule)."""
    return max_by(column, "batch")


class _Run(NamedTuple):
    first_batch: int
    last_batch: int
    buckets: int
    folder: str


class KeyedTable:
    """A table with one row per key, upserted in batches with increasing ids.

    ``merge`` maps columns to the aggregate that combines existing and new values, such as
    ``F.sum``; other columns are overwritten. ``day`` is a non-null partition date derived from the
    keys. ``bucket_by`` is the lookup key used to hash-bucket tables that grow with traffic.
    """

    SETTLE_AFTER = 20
    BUCKET_BYTES, MAX_BUCKETS = 2**21, 1024

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: str,
        keys: Sequence[str],
        day: Column | None = None,
        merge: Mapping[str, Callable[[str], Column]] | None = None,
        bucket_by: str | None = None,
    ):
        self.spark = spark
        self.keys = list(keys)
        self._day = lit(0) if day is None else unix_date(day)
        self._merge = merge or {}
        self._bucket_by = bucket_by
        self._changes = AppendTable(spark, f"{path}/changes", columns)
        self._settled = AppendTable(spark, f"{path}/runs", columns)
        # Runs are immutable once committed, so their partition listings can be cached.
        self._listed = lru_cache(4096)(partial(files.partition_values, spark))
        self.columns = self._changes.schema.names
        if files.exists(spark, f"{path}/settled"):
            raise ValueError(
                f"{path} has an earlier layout; rebuild it in a new folder"
            )

    def last_batch(self) -> int | None:
        """Return the id of the latest committed batch, if any."""
        return max(self._changes.batch_ids(), default=None)

    def holds(self, batch_id: int) -> bool:
        """Return whether this batch, or a later one, has been committed."""
        last_id = self.last_batch()
        return last_id is not None and batch_id <= last_id

    def upsert(self, batch_id: int, rows: DataFrame) -> None:
        """Upsert ``rows``, which must be unique by key. Replayed batches are ignored."""
        if not self.holds(batch_id):
            self._settle_if_due()
            self._changes.append(batch_id, rows)

    def changes(self, batch_id: int) -> DataFrame:
        """Read the rows written by ``batch_id``, which should be the latest batch."""
        return self._changes.read_batches([batch_id]).drop("batch")

    def read(self, before: int | None = None) -> DataFrame:
        """Read the full table. Pass the latest batch id as ``before`` to exclude that batch."""
        runs = self._runs()
        return self._merged(runs, self._unsettled(runs, before))

    def matching(self, lookup_keys: DataFrame, before: int | None = None) -> DataFrame:
        """Read the rows that match a row of ``lookup_keys``.

        ``lookup_keys`` may hold a subset of the key columns, but must determine day and bucket.
        """
        runs = self._runs()
        return self._merged(runs, self._unsettled(runs, before), lookup_keys)

    def _bucket(self, num_buckets: int) -> Column:
        return (
            pmod(xxhash64(self._bucket_by), lit(num_buckets))
            if num_buckets > 1
            else lit(0)
        )

    def _runs(self) -> list[_Run]:
        """List the runs that have not been compacted into a later run, newest first."""
        runs: list[_Run] = []
        for last_id in reversed(self._settled.batch_ids()):
            if not runs or last_id < runs[-1].first_batch:
                (first_id,) = self._listed(self._settled.folder(last_id), _FIRST) or [
                    last_id
                ]
                folder = f"{self._settled.folder(last_id)}/{_FIRST}={first_id}"
                (num_buckets,) = self._listed(folder, _BUCKETS) or [1]
                runs.append(
                    _Run(
                        first_id,
                        last_id,
                        num_buckets,
                        f"{folder}/{_BUCKETS}={num_buckets}",
                    )
                )
        return runs

    def _unsettled(self, runs: list[_Run], before: int | None = None) -> list[int]:
        return [
            i
            for i in self._changes.batch_ids(before)
            if not runs or i > runs[0].last_batch
        ]

    def _folders(
        self, run: _Run, buckets_by_day: dict[int, list[int]] | None
    ) -> Iterator[str]:
        for day in self._listed(run.folder, _DAY):
            folder = f"{run.folder}/{_DAY}={day}"
            if buckets_by_day is None:
                yield folder
            elif day in buckets_by_day:
                buckets = {bucket % run.buckets for bucket in buckets_by_day[day]}
                for bucket in buckets.intersection(self._listed(folder, _BUCKET)):
                    yield f"{folder}/{_BUCKET}={bucket}"

    def _merged(
        self,
        runs: list[_Run],
        batch_ids: list[int],
        lookup_keys: DataFrame | None = None,
    ) -> DataFrame:
        buckets_by_day = None
        if runs and lookup_keys is not None:
            buckets = collect_set(self._bucket(max(run.buckets for run in runs)))
            buckets_by_day = dict(
                lookup_keys.groupBy(self._day.alias(_DAY)).agg(buckets).collect()
            )
        reader = self.spark.read.schema(self._settled.schema).option(
            "recursiveFileLookup", True
        )
        compacted_dfs = [
            reader.parquet(*folders).withColumn("batch", lit(run.last_batch))
            for run in runs
            if (folders := list(self._folders(run, buckets_by_day)))
        ]
        df = union_all([self._changes.read_batches(batch_ids), *compacted_dfs])
        if lookup_keys is not None:
            df = join_dimension(
                df, lookup_keys.distinct(), lookup_keys.columns, "left_semi"
            )
        if len(batch_ids) + len(compacted_dfs) > 1:
            value_cols = [name for name in self.columns if name not in self.keys]
            merge_exprs = (
                self._merge.get(name, newest)(name).alias(name) for name in value_cols
            )
            df = df.groupBy(*self.keys).agg(*merge_exprs)
        return df.select(*self.columns)

    def _size(self, table: AppendTable, *batch_ids: int) -> int:
        return sum(
            files.get_size_bytes(self.spark, table.folder(batch_id))
            for batch_id in batch_ids
        )

    def _settle_if_due(self) -> None:
        runs = self._runs()
        pending_ids = self._unsettled(runs)
        is_last_batch_small = (
            self._size(self._changes, *pending_ids[-1:]) < self.BUCKET_BYTES
        )
        if len(pending_ids) < self.SETTLE_AFTER and is_last_batch_small:
            return
        # Data superseded by the previous compaction is kept until now so its readers can finish.
        self._changes.discard(self._changes.batch_ids(before=pending_ids[0]))
        self._settled.discard(
            [*set(self._settled.batch_ids()) - {run.last_batch for run in runs}]
        )

        size = self._size(self._changes, *pending_ids)
        first_id = pending_ids[0]
        runs_to_merge = []
        for run in runs:
            if (run_size := self._size(self._settled, run.last_batch)) > 2 * size:
                break
            size = size + run_size
            first_id = run.first_batch
            runs_to_merge = [*runs_to_merge, run]
        num_buckets = (
            2 ** (size // self.BUCKET_BYTES).bit_length() if self._bucket_by else 1
        )
        num_buckets = min(num_buckets, self.MAX_BUCKETS)
        partition_exprs = (
            lit(first_id),
            lit(num_buckets),
            self._day,
            self._bucket(num_buckets),
        )
        df = self._merged(runs_to_merge, pending_ids).withColumns(
            dict(zip(_LAYOUT_COLUMNS, partition_exprs))
        )
        df = df.hint("rebalance", _DAY, _BUCKET).sortWithinPartitions(
            *_LAYOUT_COLUMNS, *self.keys
        )
        self._settled.append(pending_ids[-1], df, partition_by=_LAYOUT_COLUMNS)
