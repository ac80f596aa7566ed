"""Batch click fraud analysis: the impact of bans and the fraud that the daily threshold misses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    timestamp_millis,
    when,
)

from footfall.functions.numbers import floor_div, sum_if
from footfall.functions.times import MINUTE, MS_PER_SECOND, ms_to_epoch_second
from footfall.operators.joins import join_dimension
from footfall.operators.ordered import with_lag_lead, with_rolling_sum
from footfall.plans.ads import USER_AD_DAY_KEYS, count_clicks
from footfall.sources.ad_log import read_clicks
from footfall.sources.schemas import FRAUD_REVIEWS, PRIOR_BANS
from footfall.sources.tables import read_table

# A user is banned for more than this many clicks on one ad in one day.
BAN_THRESHOLD = 100

SWEPT_THRESHOLDS = (5, 10, 20, 50, 100, 200, 500)

_MS_PER_MINUTE = MINUTE * MS_PER_SECOND


def peak_clicks(user_ad_counts: DataFrame) -> DataFrame:
    """Return each user's ``peak_clicks`` on one ad in one day and their total ``click_count``."""
    return user_ad_counts.groupBy("uid").agg(
        F.max("click_count").alias("peak_clicks"),
        F.sum("click_count").alias("click_count"),
    )


def compute_billable_clicks(
    clicks: DataFrame, prior_bans: DataFrame, threshold: int = BAN_THRESHOLD
) -> DataFrame:
    """Count total, banned and billable clicks per day and ad. A ban covers all a user's clicks."""
    user_key = col("uid").cast("string")
    counts = count_clicks(clicks, *USER_AD_DAY_KEYS)
    # Mask instead of filtering, so that both uses of the counts share one scan and shuffle.
    new_bans = counts.select(
        when(col("click_count") > threshold, user_key).alias("member")
    )
    bans = new_bans.union(prior_bans.select(user_key)).groupBy("member").count()
    is_banned = col("count").isNotNull()
    return (
        join_dimension(counts.withColumn("member", user_key), bans, "member", "left")
        .groupBy("click_date", "ads_id")
        .agg(
            F.sum("click_count").alias("click_count"),
            sum_if(is_banned, "click_count").alias("banned_count"),
            sum_if(~is_banned, "click_count").alias("billable_count"),
            count_if(is_banned).alias("banned_users"),
        )
    )


def billable_ad_clicks(spark: SparkSession, source: str) -> DataFrame:
    """Return daily ad totals for billing, excluding banned users' clicks, even pre-ban ones."""
    return compute_billable_clicks(
        read_clicks(spark, source), read_table(spark, source, PRIOR_BANS)
    )


def sweep_thresholds(
    clicks: DataFrame, reviews: DataFrame, thresholds: Sequence[int] = SWEPT_THRESHOLDS
) -> DataFrame:
    """Count the users each threshold would ban and evaluate it against manual review labels."""

    def build_metrics(threshold: int) -> Column:
        is_banned = col("peak_clicks") > threshold
        is_fraud = col("is_fraud")
        return struct(
            lit(threshold).alias("threshold"),
            count_if(is_banned).alias("banned_users"),
            sum_if(is_banned, "click_count").alias("banned_clicks"),
            count_if(is_banned & is_fraud).alias("fraud_banned"),
            count_if(is_banned & ~is_fraud).alias("honest_banned"),
            (count_if(is_fraud) - count_if(is_banned & is_fraud)).alias("fraud_missed"),
        )

    return (
        peak_clicks(count_clicks(clicks, *USER_AD_DAY_KEYS))
        .join(reviews.withColumnRenamed("user_id", "uid"), "uid", "full")
        .agg(array(*map(build_metrics, thresholds)).alias("outcomes"))
        .select(inline("outcomes"))
    )


def ban_threshold_sweep(spark: SparkSession, source: str) -> DataFrame:
    """Compare ban thresholds by users and clicks removed and by agreement with manual reviews."""
    return sweep_thresholds(
        read_clicks(spark, source), read_table(spark, source, FRAUD_REVIEWS)
    )


def find_bursts(
    clicks: DataFrame, max_per_minute: int = 10, threshold: int = BAN_THRESHOLD
) -> DataFrame:
    """Find users with more than ``max_per_minute`` clicks in any one-minute sliding window."""
    timestamp_counts = count_clicks(clicks, "uid", "ms")
    earliest_peak = F.min(struct(-col("rate"), "ms"))["ms"]
    bursts = (
        with_rolling_sum(
            timestamp_counts, ["uid"], "ms", "click_count", _MS_PER_MINUTE, "rate"
        )
        .where(col("rate") > max_per_minute)
        .groupBy("uid")
        .agg(
            F.max("rate").alias("peak_rate"),
            timestamp_millis(earliest_peak).alias("peak_time"),
            F.sum("click_count").alias("fast_clicks"),
        )
    )
    over_limit = (col("peak_clicks") > threshold).alias("over_daily_limit")
    peaks = peak_clicks(count_clicks(clicks, *USER_AD_DAY_KEYS))
    return bursts.join(peaks.select("uid", over_limit), "uid")


def ad_click_bursts(spark: SparkSession, source: str) -> DataFrame:
    """Find users with bot-like click rates, whether or not they exceed the daily limit."""
    return find_bursts(read_clicks(spark, source))


def aggregate_clicks_by_timestamp(clicks: DataFrame) -> DataFrame:
    """Count clicks per user, ``ms`` and area, and add the user's ``previous`` ms and area."""
    timestamp_counts = count_clicks(clicks, "uid", "ms", "area")
    time_bucket = floor_div("ms", 10 * _MS_PER_MINUTE)
    return with_lag_lead(
        timestamp_counts, ["uid"], ["ms", "area"], time_bucket, {"previous": -1}
    )


def distinct_click_buckets(clicks: DataFrame) -> DataFrame:
    """Return each user's distinct (ad, epoch second) click buckets in the ``beat`` column."""
    buckets = clicks.select(
        "uid", "ads_id", ms_to_epoch_second("ms").alias("second")
    ).distinct()
    return buckets.select("uid", struct("ads_id", "second").alias("beat"))


def find_area_hoppers(
    clicks: DataFrame, within_ms: int = 5 * _MS_PER_MINUTE, min_hops: int = 3
) -> DataFrame:
    """Find users who change area between consecutive clicks at least ``min_hops`` times."""
    is_within_window = col("ms") - col("previous.ms") <= within_ms
    is_hop = is_within_window & (col("area") != col("previous.area"))
    return (
        aggregate_clicks_by_timestamp(clicks.where(col("area") != ""))
        .groupBy("uid")
        .agg(
            count_if(is_hop).alias("hop_count"),
            F.sum("click_count").alias("click_count"),
            count_distinct("area").alias("area_count"),
            timestamp_millis(F.min(when(is_hop, col("ms")))).alias("first_hop_time"),
        )
        .where(col("hop_count") >= min_hops)
    )


def ad_area_hopping(spark: SparkSession, source: str) -> DataFrame:
    """Find users whose ad clicks repeatedly change area within minutes, a sign of proxy use."""
    return find_area_hoppers(read_clicks(spark, source))
