"""Approximate distinct counts in bounded memory, using Spark's built-in HLL sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    unix_date,
    when,
    xxhash64,
)

from footfall.functions.actions import is_category_click
from footfall.functions.times import epoch_to_date
from footfall.sinks.folders import publish
from footfall.sources.actions import filter_timed_actions
from footfall.sources.ad_log import read_clicks
from footfall.sources.schemas import ACTIONS
from footfall.sources.tables import read_table
from footfall.workspace import new_folder

# 2^13 registers or samples per sketch give a standard error of about one percent.
HLL_LG_CONFIG_K = 13


def _estimate_distinct(col_name: str) -> Column:
    # Hash the values first because the sketch would skip empty strings.
    hashed = when(col(col_name).isNotNull(), xxhash64(col_name))
    return hll_sketch_estimate(hll_sketch_agg(hashed, HLL_LG_CONFIG_K))


def estimate_visitors(actions: DataFrame) -> DataFrame:
    """Count clicks exactly and estimate distinct users and sessions per day and category."""
    group_keys = {
        "action_date": epoch_to_date("second"),
        "category_id": col("click_category_id"),
    }
    return (
        filter_timed_actions(actions.where(is_category_click()))
        .withColumns(group_keys)
        .groupBy(*group_keys)
        .agg(
            count("*").alias("click_count"),
            _estimate_distinct("user_id").alias("user_estimate"),
            _estimate_distinct("session_id").alias("session_estimate"),
        )
    )


def approx_category_visitors(spark: SparkSession, source: str) -> DataFrame:
    """Estimate daily distinct users and sessions per category in bounded memory."""
    return estimate_visitors(read_table(spark, source, ACTIONS))


def summarise_daily_users(clicks: DataFrame) -> DataFrame:
    """Compute the click count and a mergeable ``users`` sketch per ad and day."""
    return clicks.groupBy("ads_id", "click_date").agg(
        count("*").alias("click_count"),
        hll_sketch_agg("uid", HLL_LG_CONFIG_K).alias("users"),
    )


def roll_up_reach(summaries: DataFrame) -> DataFrame:
    """Roll up :func:`summarise_daily_users` output to daily, seven-day and cumulative ad reach."""
    ad_window = Window.partitionBy("ads_id").orderBy(unix_date("click_date"))
    merged = hll_union_agg("users")
    return summaries.select(
        "ads_id",
        "click_date",
        "click_count",
        hll_sketch_estimate("users").alias("day_reach"),
        hll_sketch_estimate(merged.over(ad_window.rangeBetween(-6, 0))).alias(
            "week_reach"
        ),
        hll_sketch_estimate(merged.over(ad_window)).alias("total_reach"),
    )


def approx_ad_reach_rollup(
    spark: SparkSession, source: str, folder: str | None = None
) -> DataFrame:
    """Write each ad's daily user sketches to a new folder and estimate reach from them."""
    folder = folder or new_folder(spark, "reach")
    summaries = summarise_daily_users(read_clicks(spark, source))
    publish(summaries, folder)
    return roll_up_reach(spark.read.schema(summaries.schema).parquet(folder))
