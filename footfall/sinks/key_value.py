"""Replicate store entries to a Redis-compatible server for serving."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import closing
from dataclasses import dataclass
from itertools import islice
from typing import Any

from pyspark.sql import DataFrame, Row


@dataclass(frozen=True)
class KeyValueMirror:
    """A sink that sends pipelined commands from the executors, using one connection per task.

    ``connect`` returns a client with redis-py's ``pipeline()`` and ``close()`` methods. All
    commands are idempotent, so tasks and batches are safe to retry.
    """

    connect: Callable[[], Any]
    commands_per_trip: int = 1000

    def set_fields(self, entries: DataFrame) -> None:
        """Set each ``field`` of the hash ``store_key`` to its ``content``."""
        self._send("hset", entries.select("store_key", "field", "content"))

    def remove_fields(self, entries: DataFrame) -> None:
        """Remove each ``field`` from the hash ``store_key``."""
        self._send("hdel", entries.select("store_key", "field"))

    def add_members(self, entries: DataFrame) -> None:
        """Add each ``field`` to the set ``store_key``."""
        self._send("sadd", entries.select("store_key", "field"))

    def _send(self, command: str, arguments: DataFrame) -> None:
        connect = self.connect
        chunk_size = self.commands_per_trip

        def send_partition(rows: Iterator[Row]) -> None:
            chunk = list(islice(rows, chunk_size))
            if not chunk:
                return
            with closing(connect()) as client:
                while chunk:
                    pipeline = client.pipeline(transaction=False)
                    for row in chunk:
                        getattr(pipeline, command)(*row)
                    pipeline.execute()
                    chunk = list(islice(rows, chunk_size))

        arguments.foreachPartition(send_partition)
