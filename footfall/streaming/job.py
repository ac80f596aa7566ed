"""Base class for streaming jobs: output folder, checkpointing, and idempotent micro-batches."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from footfall.operators.frames import rebind_to_session
from footfall.workspace import ScratchSpace, new_folder

DEFAULT_TRIGGER_INTERVAL = "5 seconds"


class StreamJob(ABC):
    """A streaming query and the tables that it maintains.

    After a crash, Spark replays the last batch with the same id. Every table skips batches that it
    has already committed, which gives exactly-once results wherever the crash occurs.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or new_folder(spark, "stream")
        self.checkpoint_folder = f"{self.folder}/checkpoint"

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming query. If it aggregates, each batch contains the updated groups."""

    @abstractmethod
    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Update the tables from one non-empty, cached micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output so far. Safe to call while the job runs, even from another process."""

    def start(
        self, *streams: DataFrame, interval: str = DEFAULT_TRIGGER_INTERVAL
    ) -> StreamingQuery:
        """Start the query, triggering a micro-batch every ``interval`` until stopped."""
        return self._writer(streams).trigger(processingTime=interval).start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all currently available data, stop, and return the :meth:`result`."""
        self._writer(streams).trigger(availableNow=True).start().awaitTermination()
        return self.result()

    def _writer(self, streams: tuple[DataFrame, ...]) -> DataStreamWriter:
        return (
            self.transform(*streams)
            .writeStream.outputMode("update")
            .option("checkpointLocation", self.checkpoint_folder)
            .foreachBatch(self._on_batch)
        )

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        # A stateful query's own session disables adaptive execution, and with it skew handling.
        batch = rebind_to_session(self.spark, batch)
        with ScratchSpace() as scratch:
            # count() evaluates every partition, which the state store needs even on batch replay.
            if scratch.cached(batch).count():
                self.store_batch(batch, batch_id)
