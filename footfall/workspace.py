"""Helpers for scratch folders on shared storage and for running Spark actions concurrently."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from pathlib import Path
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

from footfall.files import OwnedDirectory

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def _temporary_folder(spark: SparkSession) -> str:
    path = Path(tempfile.gettempdir(), f"footfall-{uuid.uuid4().hex}")
    folder = OwnedDirectory(spark, f"file:{path}")
    path.mkdir(mode=0o700)
    folder.remove_at_exit()
    return folder.path


def shared_folder(spark: SparkSession) -> str:
    """Return the folder accessible to all executors.

    It must be configured except in local mode, which defaults to a temp folder removed at exit.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_CONF_KEY} to a folder that all executors share"
            )
        folder = _temporary_folder(spark)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def _write_scratch(rows: DataFrame) -> tuple[DataFrame, OwnedDirectory]:
    spark = rows.sparkSession
    folder = OwnedDirectory(spark, new_folder(spark, "scratch"))
    rows.write.parquet(folder.path)
    return spark.read.schema(rows.schema).parquet(folder.path), folder


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to a scratch table that is removed when the application exits.

    This truncates the lineage and survives executor loss. Unlike ``checkpoint()``, it also gives
    the planner accurate size statistics, so that size estimates don't compound in loops.
    """
    materialized, folder = _write_scratch(rows)
    folder.remove_at_exit()
    return materialized


class ScratchSpace(ExitStack):
    """Context manager for intermediate results, which are cleaned up on exit."""

    def table(self, rows: DataFrame) -> DataFrame:
        """Like :func:`materialize`, but scoped to the ``with`` block."""
        materialized, folder = _write_scratch(rows)
        self.callback(folder.remove)
        return materialized

    def measured_table(
        self, rows: DataFrame, /, **metrics: Column
    ) -> tuple[DataFrame, dict]:
        """Like :meth:`table`, but also return aggregate ``metrics`` over the materialized rows."""
        materialized = self.table(rows)
        agg_exprs = (metric.alias(name) for name, metric in metrics.items())
        return materialized, materialized.agg(*agg_exprs).first().asDict()

    def cached(self, rows: DataFrame) -> DataFrame:
        """Cache ``rows`` on the executors. Lineage is kept, so lost partitions are recomputed."""
        self.callback(rows.unpersist)
        return rows.persist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently. A failure is raised after all have finished."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
