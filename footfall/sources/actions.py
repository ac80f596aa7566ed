"""Base views of the clickstream and its users, shared across analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from footfall.functions.times import parse_epoch_second
from footfall.operators.frames import with_pushdown_barrier

VALID_AGE_RANGE = (1, 119)


def with_epoch_second(actions: DataFrame) -> DataFrame:
    """Add ``second``, the action time in epoch seconds, or null if the timestamp is invalid."""
    return with_pushdown_barrier(actions, "second", parse_epoch_second("action_time"))


def filter_timed_actions(actions: DataFrame) -> DataFrame:
    """Return actions with a valid timestamp, adding the epoch ``second`` column."""
    return with_epoch_second(actions).where(col("second").isNotNull())


def filter_session_actions(actions: DataFrame) -> DataFrame:
    """Apply :func:`filter_timed_actions` to actions with a non-null session id."""
    return filter_timed_actions(actions.where(col("session_id").isNotNull()))


def user_profiles(users: DataFrame) -> DataFrame:
    """Return one row per user with ``age_band``, ``gender`` and ``professional``.

    Conflicts between a user's rows resolve to the minimum non-null value of each attribute.
    """
    age = F.min("age")
    return users.groupBy("user_id").agg(
        when(age.between(*VALID_AGE_RANGE), age - age % 10).alias("age_band"),
        F.min("gender").alias("gender"),
        F.min("professional").alias("professional"),
    )
