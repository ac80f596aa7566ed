"""Filter actions by a report's date and age ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from footfall.operators.joins import join_dimension
from footfall.sources.conditions import STANDARD_CONDITIONS, Conditions
from footfall.sources.schemas import ACTIONS, USERS
from footfall.sources.tables import read_tables


def filter_actions(
    actions: DataFrame, users: DataFrame, conditions: Conditions
) -> DataFrame:
    """Filter actions by date and user age. Each action appears once per matching user row."""
    eligible_users = users.where(conditions.covers_age()).select("user_id")
    return (
        actions.where(conditions.covers_date())
        .join(eligible_users, "user_id")
        .select(*actions.columns)
    )


def filter_weighted_actions(
    actions: DataFrame, users: DataFrame, conditions: Conditions
) -> DataFrame:
    """Like :func:`filter_actions`, but duplicate users increase ``weight``, not the row count."""
    eligible_users = users.where(conditions.covers_age()).groupBy("user_id")
    weights = eligible_users.agg(count("*").alias("weight"))
    return join_dimension(actions.where(conditions.covers_date()), weights, "user_id")


def read_weighted_actions(
    spark: SparkSession, source: str, conditions: Conditions = STANDARD_CONDITIONS
) -> DataFrame:
    """Read actions and users from ``source`` and apply :func:`filter_weighted_actions`."""
    return filter_weighted_actions(
        *read_tables(spark, source, ACTIONS, USERS), conditions
    )


def filtered_actions(
    spark: SparkSession, source: str, conditions: Conditions = STANDARD_CONDITIONS
) -> DataFrame:
    """Return the standard reports' input: known users' actions within the date and age ranges."""
    return filter_actions(*read_tables(spark, source, ACTIONS, USERS), conditions)
