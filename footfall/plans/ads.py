"""Ad click counts and rankings. The counts are shared by batch and streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    desc,
    lit,
    sqrt,
    timestamp_seconds,
    to_json,
)

from footfall.functions.numbers import floor_div, sum_if
from footfall.functions.text import count_map
from footfall.functions.times import HOUR, ms_to_epoch_second
from footfall.operators.ranking import histogram_quantiles, top_k
from footfall.sources.ad_log import read_clicks

USER_AD_DAY_KEYS = ("uid", "click_date", "ads_id")
LOCATION_AD_DAY_KEYS = ("click_date", "area", "city", "ads_id")


def count_clicks(clicks: DataFrame, *keys: str) -> DataFrame:
    """Compute ``click_count`` grouped by ``keys``. On a stream, this is a running count."""
    return clicks.groupBy(*keys).agg(F.count("*").alias("click_count"))


def sum_clicks(counts: DataFrame, *keys: str) -> DataFrame:
    """Roll up ``click_count`` to the coarser grain of ``keys``."""
    return counts.groupBy(*keys).agg(F.sum("click_count").alias("click_count"))


def leading_ads(location_counts: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` ads per day and area, by clicks summed over the area's cities."""
    area_counts = sum_clicks(location_counts, "click_date", "area", "ads_id")
    return top_k(
        area_counts, ["click_date", "area"], [desc("click_count"), "ads_id"], k
    )


def top_ads_json(location_counts: DataFrame, k: int = 3) -> DataFrame:
    """Return :func:`leading_ads` as a JSON map of ad to clicks per day and area, in rank order."""
    top_ads = to_json(count_map("ads_id", "click_count", order="place"))
    return (
        leading_ads(location_counts, k)
        .groupBy("click_date", "area")
        .agg(top_ads.alias("top_ads"))
    )


def minute_counts_json(minute_counts: DataFrame) -> DataFrame:
    """Return a JSON map of ``minute`` label to clicks per ad. A day has only 1,440 such labels."""
    counts_json = to_json(count_map("minute", "click_count", order="minute"))
    return (
        sum_clicks(minute_counts, "ads_id", "minute")
        .groupBy("ads_id")
        .agg(
            counts_json.alias("minute_counts"),
            F.sum("click_count").alias("click_count"),
        )
    )


def measure_reach(clicks: DataFrame) -> DataFrame:
    """Compute each ad's distinct user count and exact quantiles of clicks per user."""
    histogram = (
        count_clicks(clicks, "ads_id", "uid")
        .groupBy("ads_id", col("click_count").alias("clicks"))
        .agg(F.count("*").alias("users"))
    )
    percentiles = {"median_clicks": 50, "p99_clicks": 99, "max_clicks": 100}
    totals = (
        F.sum(col("clicks") * col("users")).alias("click_count"),
        F.sum("users").alias("user_count"),
        sum_if(col("clicks") == 1, "users").alias("single_click_users"),
    )
    return histogram_quantiles(
        histogram, ["ads_id"], "clicks", "users", percentiles, *totals
    )


def ad_reach_frequency(spark: SparkSession, source: str) -> DataFrame:
    """Report each ad's reach (distinct users) and frequency (distribution of clicks per user)."""
    return measure_reach(read_clicks(spark, source))


def find_spikes(
    clicks: DataFrame,
    baseline_hours: int = 24,
    z_threshold: int = 4,
    min_clicks: int = 10,
) -> DataFrame:
    """Find hours where an ad's click z-score against the preceding hours exceeds ``z_threshold``.

    The inequality is cross-multiplied and squared so that it uses exact integer arithmetic.
    """
    hourly_counts = clicks.groupBy(
        "ads_id", floor_div(ms_to_epoch_second("ms"), HOUR).alias("hour")
    ).agg(F.count("*").alias("click_count"), count_distinct("uid").alias("user_count"))
    baseline_window = (
        Window.partitionBy("ads_id").orderBy("hour").rangeBetween(-baseline_hours, -1)
    )
    count = col("click_count").cast("decimal(18,0)")
    total = coalesce(F.sum(count).over(baseline_window), lit(0))
    sum_of_squares = coalesce(F.sum(count * count).over(baseline_window), lit(0))
    excess = baseline_hours * count - col("total")
    is_spike = (excess > 0) & (excess * excess > z_threshold**2 * col("spread"))
    return (
        hourly_counts.withColumns(
            {"total": total, "spread": baseline_hours * sum_of_squares - total * total}
        )
        .where((col("click_count") >= min_clicks) & is_spike)
        .select(
            "ads_id",
            timestamp_seconds(col("hour") * HOUR).alias("hour_start"),
            "click_count",
            "user_count",
            (col("total").cast("double") / baseline_hours).alias("baseline_mean"),
            (sqrt("spread") / baseline_hours).alias("baseline_stddev"),
        )
    )


def ad_traffic_spikes(spark: SparkSession, source: str) -> DataFrame:
    """Report the hours in which an ad's clicks spike above its trailing 24-hour baseline."""
    return find_spikes(read_clicks(spark, source))
