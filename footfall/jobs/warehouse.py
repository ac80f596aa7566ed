"""Load the shop tables into the catalog and run SQL reports against them."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, inline, lit, posexplode, struct

from footfall.catalog import create_database, replace_table
from footfall.functions.city_split import register_city_count
from footfall.functions.numbers import sum_if
from footfall.operators.frames import union_all
from footfall.sources.schemas import ACTIONS, CITIES, PRODUCTS, USERS
from footfall.sources.tables import CATALOG_PREFIX, read_table, read_tables
from footfall.workspace import run_concurrently

SHOP_TABLES = (ACTIONS, USERS, PRODUCTS, CITIES)

# Grouping sets pre-aggregate by city and by user, so no task collects all of a group's clicks.
CLICKS_BY_PROFESSION_AND_SELLER = """
WITH counted AS (
    SELECT date, professional, extend_info, city_name, user_id, count(*) AS clicks
    FROM user_visit_action
    JOIN user_info USING (user_id)
    JOIN product_info ON product_id = click_product_id
    JOIN city_info USING (city_id)
    WHERE click_product_id > 0
    GROUP BY date, professional, extend_info, GROUPING SETS ((city_name), (user_id))
), grouped AS (
    SELECT date, professional, extend_info,
           sum(clicks) FILTER (WHERE user_id IS NULL) AS click_count,
           count(user_id) AS user_count,
           collect_list(struct(city_name, clicks)) FILTER (WHERE user_id IS NULL) AS cities
    FROM counted
    GROUP BY date, professional, extend_info
)
SELECT * EXCEPT (cities), weighted_city_count(cities) AS city_remark FROM grouped
"""


def load_tables(spark: SparkSession, source_dir: str, database: str) -> None:
    """Replace the shop tables in ``database`` with the files in ``source_dir``.

    All schemas are validated first, so a malformed file leaves every table unchanged.
    """
    actions, *dimension_tables = read_tables(spark, source_dir, *SHOP_TABLES)
    # Cluster by date so that the reports' date filters can skip files and row groups.
    actions = actions.repartitionByRange("date", "action_time", "session_id")
    inputs = zip([actions.sortWithinPartitions("date"), *dimension_tables], SHOP_TABLES)
    run_concurrently(
        spark, *(partial(replace_table, df, database, name) for df, name in inputs)
    )


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """Return one row per column with its type, row count, null count and exact distinct count."""
    values = array(*(col(column).cast("string") for column in df.columns))
    unpivoted = df.select(posexplode(values).alias("index", "value"))
    is_null = col("value").isNull()
    profiles = []
    for index, (column, column_type) in enumerate(df.dtypes):
        in_column = col("index") == index
        profiles.append(
            struct(
                lit(table_name).alias("table_name"),
                lit(column).alias("column_name"),
                lit(column_type).alias("column_type"),
                sum_if(in_column, "count").alias("row_count"),
                sum_if(in_column & is_null, "count").alias("null_count"),
                count_if(in_column & ~is_null).alias("distinct_count"),
            )
        )
    frequencies = unpivoted.groupBy("index", "value").count()
    return frequencies.agg(array(*profiles).alias("profiles")).select(
        inline("profiles")
    )


def warehouse_load(
    spark: SparkSession, source: str, database: str | None = None
) -> DataFrame:
    """Load the four shop tables into a catalog database and profile the loaded tables.

    If ``database`` is omitted, a new one is created in the cluster's shared directory.
    """
    database = database or create_database(spark)
    load_tables(spark, source, database)
    return union_all(
        profile_table(read_table(spark, CATALOG_PREFIX + database, table), table)
        for table in SHOP_TABLES
    )


def run_report(spark: SparkSession, source: str, report_sql: str) -> DataFrame:
    """Run a SQL report with the shop tables as temp views and ``city_count`` registered."""
    for table in SHOP_TABLES:
        read_table(spark, source, table).createOrReplaceTempView(table)
    register_city_count(spark)
    return spark.sql(report_sql)


def catalog_sql_job(
    spark: SparkSession, source: str, database: str | None = None
) -> DataFrame:
    """Count product clicks per day, profession and seller, with a city breakdown.

    Runs as SQL over catalog tables. A source that isn't in the catalog yet is loaded first.
    """
    if not source.startswith(CATALOG_PREFIX):
        database = database or create_database(spark)
        load_tables(spark, source, database)
        source = CATALOG_PREFIX + database
    return run_report(spark, source, CLICKS_BY_PROFESSION_AND_SELLER)
