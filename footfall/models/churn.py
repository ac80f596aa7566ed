"""Churn prediction for recently active users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, log1p, when

from footfall.functions.actions import has_order
from footfall.functions.numbers import floor_div, sum_if
from footfall.functions.times import DAY
from footfall.models import DEFAULT_CUTOFF
from footfall.models.classifier import fit_and_score
from footfall.sources.actions import filter_timed_actions
from footfall.sources.schemas import ACTIONS
from footfall.sources.tables import read_table
from footfall.workspace import materialize

RECENT_DAYS = 28
ABSENT_DAYS = 14


def score_churn(actions: DataFrame, cutoff: int = DEFAULT_CUTOFF) -> DataFrame:
    """Predict the churn probability of each user active in the four weeks before ``cutoff``.

    Churn means no activity in the following two weeks. The model trains on a snapshot from two
    weeks earlier, whose labels are all known by the cutoff. ``day`` is relative to each snapshot.
    """
    day = col("day")

    def in_last_days(days: int) -> Column:
        return day.between(-days, -1)

    features = {
        "days_away": -F.max(when(day < 0, day)),
        "actions": sum_if(in_last_days(RECENT_DAYS), "actions"),
        "orders": sum_if(in_last_days(RECENT_DAYS), "orders"),
        **{
            f"days_of_{days}": count_if(in_last_days(days))
            for days in (7, 14, RECENT_DAYS, 49)
        },
    }
    snapshots = materialize(
        filter_timed_actions(actions)
        .groupBy("user_id", floor_div(col("second") - cutoff, DAY).alias("day"))
        .agg(count("*").alias("actions"), count_if(has_order()).alias("orders"))
        .withColumn("asked_earlier", explode(lit([0, ABSENT_DAYS])))
        .withColumn("day", day + col("asked_earlier"))
        .groupBy("user_id", "asked_earlier")
        .agg(
            (count_if(day.between(0, ABSENT_DAYS - 1)) == 0).alias("churned"),
            *(log1p(value).alias(name) for name, value in features.items()),
        )
        .where(col("actions") > 0)
    )
    current, training = (
        snapshots.where(col("asked_earlier") == lag) for lag in (0, ABSENT_DAYS)
    )
    scored = fit_and_score(
        current, training, key="user_id", label="churned", numeric=[*features]
    )
    return scored.select("user_id", "churned", "score")


def user_churn_model(spark: SparkSession, source: str) -> DataFrame:
    """Predict each recently active user's probability of churning in the next two weeks."""
    return score_churn(read_table(spark, source, ACTIONS))
