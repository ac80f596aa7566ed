"""Jobs that split the raw clickstream into valid and quarantined rows.

If ``output_dir`` is omitted, a run writes to a new directory under the cluster's shared directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_append,
    array_size,
    col,
    count,
    explode,
    lit,
    nullif,
    timestamp_seconds,
    when,
    xxhash64,
)

from footfall.functions.actions import MISSING_ID, kind
from footfall.functions.text import parse_id_list
from footfall.functions.times import epoch_to_date, parse_date, parse_epoch_second
from footfall.operators.frames import bounded_shuffle_partitions, union_all
from footfall.plans.quality import (
    ORDER_LIST_COLUMNS,
    PAY_LIST_COLUMNS,
    action_validation_rules,
    check_actions,
)
from footfall.sources.actions import filter_timed_actions
from footfall.sources.schemas import ACTIONS, CITIES, USERS
from footfall.sources.tables import read_table, read_tables
from footfall.workspace import new_folder, run_concurrently

ACCEPTED = "accepted"
QUARANTINED = "quarantined"


def _overwrite_partitions(df: DataFrame, path: str, partition_col: str) -> DataFrame:
    """Overwrite only the partitions present in ``df`` and return the full stored table."""
    writer = df.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, mode="overwrite", partitionBy=partition_col)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def validate_actions(
    actions: DataFrame, users: DataFrame, cities: DataFrame, output_dir: str
) -> DataFrame:
    """Sort actions into the tables ``verdict=accepted`` and ``verdict=quarantined``, in one pass.

    Both lie in ``folder``, which must be new. Returns the stored rows with their ``broken_rules``.
    """
    verdict = when(array_size("broken_rules") == 0, ACCEPTED).otherwise(QUARANTINED)
    validated = check_actions(actions, users, cities).withColumn("verdict", verdict)
    validated.write.parquet(output_dir, partitionBy="verdict")
    return actions.sparkSession.read.schema(validated.schema).parquet(output_dir)


def count_validation_results(validated: DataFrame) -> DataFrame:
    """Count actions per violated rule and per verdict, including zero counts."""
    check_names = lit([*action_validation_rules(), QUARANTINED, ACCEPTED])
    all_checks = validated.sparkSession.range(1, numPartitions=1).select(
        explode(check_names).alias("name")
    )
    observed = validated.select(
        explode(array_append("broken_rules", col("verdict"))).alias("name")
    )
    return (
        union_all([all_checks, observed.withColumn("found", lit(True))])
        .groupBy(col("name").alias("check_name"))
        .agg(count("found").alias("action_count"))
    )


def action_validation(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Validate all actions, quarantine the invalid ones, and return counts per rule and verdict."""
    tables = read_tables(spark, source, ACTIONS, USERS, CITIES)
    return count_validation_results(
        validate_actions(*tables, output_dir or new_folder(spark, "validation"))
    )


def to_typed_actions(actions: DataFrame) -> DataFrame:
    """Convert actions with a valid time to a typed schema: timestamp, kind, null ids, id arrays."""
    click_id_cols = ("click_category_id", "click_product_id")
    return filter_timed_actions(actions).select(
        epoch_to_date("second").alias("action_date"),
        timestamp_seconds("second").alias("action_time"),
        "user_id",
        "session_id",
        "page_id",
        kind().alias("kind"),
        "search_keyword",
        *(nullif(name, lit(MISSING_ID)).alias(name) for name in click_id_cols),
        *(
            parse_id_list(name).alias(name)
            for name in (*ORDER_LIST_COLUMNS, *PAY_LIST_COLUMNS)
        ),
        "city_id",
    )


def _deduplicate_by_time_range(actions: DataFrame) -> DataFrame:
    """Deduplicate actions in partitions of bounded size, range-partitioned by time.

    The shuffle comes first because a plain ``distinct`` holds an entire file split in memory.
    """
    num_partitions = bounded_shuffle_partitions(actions.sparkSession, actions.count())
    hashed = actions.withColumn("_hash", xxhash64(*actions.columns))
    return (
        hashed.repartitionByRange(num_partitions, "action_time", "_hash")
        .distinct()
        .drop("_hash")
    )


def write_typed_actions(actions: DataFrame, output_dir: str) -> DataFrame:
    """Write deduplicated actions to the ``actions`` table, partitioned by day, and return it.

    Rows without a valid time go to ``quarantine``, partitioned by log date. In both tables, a rerun
    overwrites only the partitions it writes. Skewed days are spread across several tasks.
    """
    typed_actions = to_typed_actions(_deduplicate_by_time_range(actions))
    quarantined = actions.where(parse_epoch_second("action_time").isNull()).distinct()
    quarantined = quarantined.withColumn("logged_on", parse_date("date"))
    stored_actions, _ = run_concurrently(
        actions.sparkSession,
        lambda: _overwrite_partitions(
            typed_actions, f"{output_dir}/actions", "action_date"
        ),
        lambda: _overwrite_partitions(
            quarantined, f"{output_dir}/quarantine", "logged_on"
        ),
    )
    return stored_actions


def typed_action_table(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite the raw clickstream as a typed table partitioned by day, without exact duplicates."""
    actions = read_table(spark, source, ACTIONS)
    return write_typed_actions(actions, output_dir or new_folder(spark, "typed"))
