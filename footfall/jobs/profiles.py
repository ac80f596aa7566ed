"""Build the user profile table used for targeting and support."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    get,
    lit,
    sort_array,
    struct,
    timestamp_seconds,
)

from footfall.catalog import create_database, replace_table
from footfall.functions.actions import is_category_click, has_order
from footfall.functions.times import epoch_to_date
from footfall.operators.ranking import top_k
from footfall.plans.ads import USER_AD_DAY_KEYS, count_clicks
from footfall.plans.fraud import BAN_THRESHOLD, peak_clicks
from footfall.sources.actions import filter_timed_actions
from footfall.sources.ad_log import read_clicks
from footfall.sources.schemas import ACTIONS, PRIOR_BANS, USERS
from footfall.sources.tables import read_tables
from footfall.workspace import materialize

PROFILE_TABLE = "user_profiles"


def _top_values_per_user(counts: DataFrame, value_col: str, k: int) -> DataFrame:
    """Return each user's top ``k`` values by total ``count``, breaking ties by smallest value."""
    totals = counts.groupBy("user_id", value_col).agg(F.sum("count").alias("count"))
    top_by_user = top_k(totals, ["user_id"], [desc("count"), value_col], k).groupBy(
        "user_id"
    )
    return top_by_user.agg(
        sort_array(collect_list(struct("place", value_col)))[value_col].alias(value_col)
    )


def build_profiles(
    users: DataFrame, actions: DataFrame, prior_bans: DataFrame, clicks: DataFrame
) -> DataFrame:
    """Build one row per user in ``users`` or either log. Each log is read and aggregated once."""
    action_counts = materialize(
        filter_timed_actions(actions)
        .groupBy(
            "user_id",
            epoch_to_date("second").alias("day"),
            "city_id",
            "click_category_id",
        )
        .agg(
            count("*").alias("count"),
            count_if(has_order()).alias("orders"),
            F.max("second").alias("second"),
        )
    )
    daily_ad_clicks = materialize(count_clicks(clicks, *USER_AD_DAY_KEYS))
    ad_counts = daily_ad_clicks.withColumnsRenamed(
        {"uid": "user_id", "click_count": "count"}
    )
    profiles = users.groupBy("user_id").agg(
        lit(True).alias("known"),
        F.min("age").alias("age"),
        F.min("gender").alias("gender"),
    )
    activity = action_counts.groupBy("user_id").agg(
        timestamp_seconds(F.max("second")).alias("last_seen"),
        count_distinct("day").alias("active_days"),
        F.sum("orders").alias("order_count"),
    )
    for features in (
        activity,
        _top_values_per_user(action_counts, "city_id", 1),
        _top_values_per_user(
            action_counts.where(is_category_click()), "click_category_id", 3
        ),
        _top_values_per_user(ad_counts, "ads_id", 1),
        peak_clicks(daily_ad_clicks).withColumnRenamed("uid", "user_id"),
    ):
        profiles = profiles.join(features, "user_id", "full")
    return (
        profiles.join(prior_bans, col("uid") == col("user_id").cast("string"), "left")
        .fillna(0, ["active_days", "order_count", "click_count", "peak_clicks"])
        .fillna(False, ["known"])
        .select(
            *(
                "user_id",
                "known",
                "age",
                "gender",
                "last_seen",
                "active_days",
                "order_count",
            ),
            get("city_id", 0).alias("home_city_id"),
            coalesce("click_category_id", array()).alias("top_category_ids"),
            col("click_count").alias("ad_click_count"),
            get("ads_id", 0).alias("top_ads_id"),
            (col("uid").isNotNull() | (col("peak_clicks") > BAN_THRESHOLD)).alias(
                "banned"
            ),
        )
    )


def user_profile_job(
    spark: SparkSession, source: str, database: str | None = None
) -> DataFrame:
    """Rebuild the user profile catalog table and return its contents."""
    database = database or create_database(spark)
    tables = read_tables(spark, source, USERS, ACTIONS, PRIOR_BANS)
    replace_table(
        build_profiles(*tables, read_clicks(spark, source)), database, PROFILE_TABLE
    )
    return spark.table(f"{database}.{PROFILE_TABLE}")
