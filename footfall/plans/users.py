"""User metrics: activity, cohort retention and purchasing behaviour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    sequence,
)

from footfall.functions.actions import has_payment
from footfall.functions.numbers import floor_div
from footfall.functions.text import parse_id_list
from footfall.functions.times import epoch_to_date, epoch_to_week_start
from footfall.sources.actions import filter_timed_actions
from footfall.sources.schemas import ACTIONS
from footfall.sources.tables import read_table
from footfall.workspace import materialize


def count_active_users(actions: DataFrame) -> DataFrame:
    """Count daily active, new and paying users, sessions, and rolling seven-day active users.

    Each active day is forward-filled for up to six days, stopping before the user's next active
    day. This counts each user once per day and avoids a distinct count over overlapping windows.
    """
    dated_actions = filter_timed_actions(actions).withColumn(
        "action_date", epoch_to_date("second")
    )
    user_window = Window.partitionBy("user_id").orderBy("action_date")
    days_to_next = datediff(lead("action_date").over(user_window), "action_date")
    is_active = col("days_ago") == 0
    user_counts = (
        dated_actions.groupBy("user_id", "action_date")
        .agg(bool_or(has_payment()).alias("paid"))
        .withColumns(
            {
                "is_new": lag("action_date").over(user_window).isNull(),
                "carried_days": least(days_to_next, lit(7)),
            }
        )
        .withColumn("days_ago", explode(sequence(lit(0), col("carried_days") - 1)))
        .groupBy(date_add("action_date", "days_ago").alias("action_date"))
        .agg(
            count_if(is_active).alias("active_users"),
            count_if(is_active & col("is_new")).alias("new_users"),
            count_if(is_active & col("paid")).alias("paying_users"),
            count("*").alias("weekly_users"),
        )
    )
    session_counts = dated_actions.groupBy("action_date").agg(
        count_distinct("session_id").alias("session_count")
    )
    return user_counts.join(session_counts, "action_date").select(
        "action_date",
        "active_users",
        "new_users",
        "paying_users",
        "session_count",
        "weekly_users",
    )


def daily_active_users(spark: SparkSession, source: str) -> DataFrame:
    """Return daily counts of active, new and paying users, sessions, and seven-day active users."""
    return count_active_users(read_table(spark, source, ACTIONS))


def compute_cohort_retention(actions: DataFrame) -> DataFrame:
    """Compute active users and retention by cohort (first active week) and week offset."""
    user_weeks = (
        filter_timed_actions(actions)
        .select("user_id", epoch_to_week_start("second").alias("week"))
        .distinct()
    )
    weeks_later = (datediff("week", "cohort_week") / 7).cast("int")
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return (
        user_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_week", weeks_later.alias("weeks_later"))
        .agg(count("*").alias("active_users"))
        .select(
            "cohort_week",
            "weeks_later",
            cohort_size.alias("cohort_size"),
            "active_users",
        )
        .withColumn("retention", col("active_users") / col("cohort_size"))
    )


def weekly_retention(spark: SparkSession, source: str) -> DataFrame:
    """Return week-by-week retention for each weekly cohort of new users."""
    return compute_cohort_retention(read_table(spark, source, ACTIONS))


def _score_quintiles(buyers: DataFrame, metric_col: str, score_col: str) -> DataFrame:
    """Score each distinct ``metric_col`` value from 1 to 5 by the share of buyers below it.

    Only the histogram is sorted. It is small because dates and counts have low cardinality.
    """
    buyers_below = F.sum("count").over(Window.orderBy(metric_col)) - col("count")
    total_buyers = F.sum("count").over(Window.partitionBy())
    quintile = (1 + floor_div(5 * buyers_below, total_buyers)).cast("int")
    return (
        buyers.groupBy(metric_col).count().select(metric_col, quintile.alias(score_col))
    )


def score_buyers(actions: DataFrame) -> DataFrame:
    """Score each paying user from 1 (worst) to 5 on recency, frequency and volume."""
    item_count = array_size(parse_id_list("pay_product_ids"))
    payments = actions.where(col("pay_product_ids").isNotNull() & (item_count > 0))
    buyers = materialize(
        filter_timed_actions(payments)
        .groupBy("user_id")
        .agg(
            epoch_to_date(F.max("second")).alias("last_day"),
            count("*").alias("payment_count"),
            F.sum(item_count).alias("item_count"),
        )
    )
    recency = _score_quintiles(buyers, "last_day", "recency_score").withColumn(
        "recency_days",
        datediff(F.max("last_day").over(Window.partitionBy()), "last_day"),
    )
    return (
        buyers.join(recency, "last_day")
        .join(
            _score_quintiles(buyers, "payment_count", "frequency_score"),
            "payment_count",
        )
        .join(_score_quintiles(buyers, "item_count", "volume_score"), "item_count")
        .select(
            "user_id",
            "recency_days",
            "payment_count",
            "item_count",
            "recency_score",
            "frequency_score",
            "volume_score",
        )
    )


def buyer_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return recency, frequency and volume scores for every paying user."""
    return score_buyers(read_table(spark, source, ACTIONS))
