"""Builders for small input tables."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.sources.schemas import SCHEMAS

# Test timestamps are offsets from this midnight, which is also the start of a week.
MIDNIGHT = datetime(2018, 12, 24)
MIDNIGHT_MS = int(MIDNIGHT.replace(tzinfo=timezone.utc).timestamp()) * 1000


def at(seconds: float) -> datetime:
    return MIDNIGHT + timedelta(seconds=seconds)


def make_action(second: int = 0, **overrides) -> dict:
    """Build a default page view row, with optional column overrides."""
    return {
        "date": f"{at(second):%Y-%m-%d}",
        "action_time": f"{at(second):%Y-%m-%d %H:%M:%S}",
        "user_id": 1,
        "session_id": "s",
        "page_id": 1,
        "click_category_id": -1,
        "click_product_id": -1,
        "city_id": 1,
        **overrides,
    }


def line(
    ms: int = 0, uid: int = 1, ad: int = 1, area: str = "N", city: str = "a"
) -> str:
    return f"{MIDNIGHT_MS + ms} {area} {city} {uid} {ad}"


def make_log_records(*arrivals: tuple[float, str | None]) -> list[dict]:
    """Build log records for a single partition from (arrival second, value) pairs."""
    return [
        {
            "log_partition": 0,
            "log_offset": offset,
            "arrived_at": at(second),
            "value": value,
        }
        for offset, (second, value) in enumerate(arrivals)
    ]


def make_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table]))


def make_table_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows))


def make_df(spark: SparkSession, schema_ddl: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame through Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, to_arrow_schema(schema)))


def write_source(folder: Path, **tables: list[dict]) -> str:
    """Write one Parquet file per table and return the folder path. Omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in SCHEMAS:
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])), folder / f"{table}.parquet"
        )
    return str(folder)


def append_stream_file(source_dir: Path, table: str, rows: list[dict]) -> None:
    """Append one Parquet file to a streaming source table."""
    folder = source_dir / f"{table}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    name = f"part-{len(list(folder.iterdir()))}.parquet"
    pq.write_table(make_arrow_table(table, rows), folder / f"_{name}")
    (folder / f"_{name}").rename(folder / name)
