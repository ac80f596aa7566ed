"""Parquet tables with atomic directory commits, so readers never see partial writes.

Data is written to a hidden staging directory that is renamed on completion. Like Spark's streaming
checkpoints, this requires a file system with atomic renames.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from footfall import files
from footfall.operators.frames import empty_frame


def publish(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> files.OwnedDirectory:
    """Atomically write ``rows`` to the new directory ``path``."""
    spark = rows.sparkSession
    target = files.OwnedDirectory(spark, path)
    staging = files.OwnedDirectory(
        spark, f"{path.rpartition('/')[0]}/_pending-{uuid.uuid4().hex}"
    )
    try:
        rows.write.partitionBy(list(partition_by)).parquet(staging.path)
        files.rename(spark, staging.path, target.path)
    except Exception:
        staging.remove()
        raise
    return target


class AppendTable:
    """A table with one ``batch=<id>`` partition per batch. Appends are idempotent by batch id."""

    def __init__(self, spark: SparkSession, path: str, columns: str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(columns)
        self._written: dict[int, files.OwnedDirectory] = {}

    def folder(self, batch_id: int) -> str:
        """Return the directory path for a batch."""
        return f"{self.path}/batch={batch_id}"

    def batch_ids(self, before: int | None = None) -> list[int]:
        """List committed batch ids in ascending order, optionally only those below ``before``."""
        ids = sorted(files.partition_values(self.spark, self.path, "batch"))
        return [batch_id for batch_id in ids if before is None or batch_id < before]

    def append(
        self, batch_id: int, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Write a batch, unless it is already committed."""
        if not files.exists(self.spark, self.folder(batch_id)):
            output_df = rows.select(*self.schema.names, *partition_by)
            self._written[batch_id] = publish(
                output_df, self.folder(batch_id), partition_by
            )

    def append_if_any(self, batch_id: int, rows: DataFrame) -> None:
        """Like :meth:`append`, but for sparse output: empty batches create no directory."""
        if not rows.isEmpty():
            self.append(batch_id, rows)

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the ``batch`` partition column."""
        schema = StructType([*self.schema, StructField("batch", LongType())])
        if not batch_ids:
            return empty_frame(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self.folder, batch_ids))

    def read(self) -> DataFrame:
        """Read all committed batches."""
        if not files.exists(self.spark, self.path):
            return empty_frame(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path).drop("batch")

    def discard(self, batch_ids: Sequence[int]) -> None:
        """Delete the given batches if this instance wrote them. Data from earlier runs is kept."""
        for batch_id in self._written.keys() & batch_ids:
            self._written.pop(batch_id).remove()


class SnapshotTable:
    """A table of bounded size that each batch replaces with a full snapshot."""

    # Retain this many recent versions so that in-flight readers of older snapshots can finish.
    KEPT_VERSIONS = 20

    def __init__(self, spark: SparkSession, path: str, columns: str):
        self._versions = AppendTable(spark, path, columns)

    def replace(self, batch_id: int, rows: DataFrame) -> None:
        """Replace the table's contents with ``rows``, unless this batch is already committed."""
        self._versions.append(batch_id, rows)
        self._versions.discard(self._versions.batch_ids()[: -self.KEPT_VERSIONS])

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the latest one prior to batch ``before``."""
        return self._versions.read_batches(self._versions.batch_ids(before)[-1:]).drop(
            "batch"
        )
