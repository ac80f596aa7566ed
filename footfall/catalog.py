"""Catalog tables that persist across processes without a metastore server.

Each load writes a new versioned directory under the database location, and the catalog points to
the latest version. If a table is missing from a process's catalog, it is re-registered from that
directory. Loads never modify earlier versions, so in-flight readers can finish and a failed load
leaves the table unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall import files
from footfall.sinks.folders import publish
from footfall.workspace import new_folder


def _loads(spark: SparkSession, database: str, table: str) -> tuple[str, list[int]]:
    if spark.catalog.databaseExists(database):
        location = spark.catalog.getDatabase(database).locationUri
    else:
        location = f"{spark.conf.get('spark.sql.warehouse.dir')}/{database.lower()}.db"
    table_dir = f"{location}/{table}-loads"
    return table_dir, files.partition_values(spark, table_dir, "load")


def _register_external_table(
    spark: SparkSession, database: str, table: str, path: str
) -> None:
    spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database})
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", {"name": f"{database}.{table}"})
    spark.catalog.createTable(f"{database}.{table}", path, "parquet")


def replace_table(rows: DataFrame, database: str, table: str) -> None:
    """Replace the table's contents by writing ``rows`` as a new version."""
    table_dir, versions = _loads(rows.sparkSession, database, table)
    published = publish(rows, f"{table_dir}/load={max(versions, default=0) + 1}")
    _register_external_table(rows.sparkSession, database, table, published.path)


def resolve_table(spark: SparkSession, database: str, table: str) -> str:
    """Return the qualified table name, registering the table if an earlier process loaded it."""
    qualified_name = f"{database}.{table}"
    if not spark.catalog.tableExists(qualified_name):
        table_dir, versions = _loads(spark, database, table)
        if versions:
            _register_external_table(
                spark, database, table, f"{table_dir}/load={max(versions)}"
            )
    return qualified_name


def create_database(spark: SparkSession) -> str:
    """Create a database in the cluster's shared directory and return its name."""
    path = new_folder(spark, "warehouse")
    name = path.rpartition("/")[2].replace("-", "_")
    spark.sql(
        "CREATE DATABASE IDENTIFIER(:name) LOCATION :path", {"name": name, "path": path}
    )
    return name
