"""Batch and streaming readers for the input tables.

A *source* is either a directory containing one ``<table>.parquet`` file or directory per table, or
``catalog:<database>`` for tables in the Spark catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall import files
from footfall.catalog import resolve_table
from footfall.sources.schemas import SCHEMAS

CATALOG_PREFIX = "catalog:"


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing or has the wrong data type."""


def enforce_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of ``table`` in order. Raises if any is missing or mistyped."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{field.name} should be {field.dataType.simpleString()}"
        f" but is {actual_types.get(field.name, 'missing')}"
        for field in SCHEMAS[table]
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaMismatch(f"{table}: {'; '.join(errors)}")
    return df.select(*SCHEMAS[table].names)


def table_path(folder: str, table: str) -> str:
    """Return the Parquet path of ``table`` in a directory source."""
    return f"{folder.rstrip('/')}/{table}.parquet"


def _resolve_catalog_table(spark: SparkSession, source: str, table: str) -> str:
    return resolve_table(spark, source.removeprefix(CATALOG_PREFIX), table)


def read_raw_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read a table without schema validation."""
    if source.startswith(CATALOG_PREFIX):
        return spark.table(_resolve_catalog_table(spark, source, table))
    return spark.read.parquet(table_path(source, table))


def read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read a table and enforce its declared schema. Raises :class:`SchemaMismatch` on failure."""
    return enforce_schema(read_raw_table(spark, source, table), table)


def read_tables(spark: SparkSession, source: str, *tables: str) -> list[DataFrame]:
    """Read multiple tables from the same source."""
    return [read_table(spark, source, table) for table in tables]


def stream_table(
    spark: SparkSession, source: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream, oldest files first.

    By default, each micro-batch reads all new files. Jobs that depend on arrival order may set
    ``files_per_batch`` only if the files were written in that order.
    """
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if source.startswith(CATALOG_PREFIX):
        return enforce_schema(
            reader.table(_resolve_catalog_table(spark, source, table)), table
        )
    path = table_path(source, table)
    if files.is_file(spark, path):
        # The file source only accepts directories and globs, so match a single file with a glob.
        path = table_path(source, f"{{{table}}}")
    return reader.schema(SCHEMAS[table]).parquet(path)
