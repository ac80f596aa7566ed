"""Hourly click forecasts for each ad."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    timestamp_seconds,
    unix_seconds,
)

from footfall.functions.numbers import floor_div
from footfall.functions.times import DAY, HOUR, epoch_second, ms_to_epoch_second
from footfall.operators.ranking import histogram_quantiles
from footfall.sources.ad_log import read_clicks
from footfall.workspace import materialize

DEFAULT_DAY = "2019-01-05"

# Exponential decay factor: the weight of each day in the log relative to the next one.
DAILY_DECAY = 0.9


def _compute_day_weights(history: DataFrame) -> DataFrame:
    """Compute an exponentially decayed ``weight`` for each ``day`` that has clicks.

    ``since`` is the cumulative weight of that day and all later days. Days without clicks are
    skipped, so a very old outlier timestamp adds only one day.
    """
    latest_first = Window.orderBy(desc("day"))
    days = history.select("day").distinct()
    days = days.withColumn(
        "weight", F.pow(DAILY_DECAY, row_number().over(latest_first))
    )
    return days.withColumn("since", F.sum("weight").over(latest_first))


def _compute_daily_levels(history: DataFrame) -> DataFrame:
    """Compute each ad's weighted median of daily clicks since its first click.

    The median is robust to one-off spikes.
    """
    active = history.groupBy("ads_id", "day", "weight", "since").agg(
        F.sum("known").alias("clicks")
    )
    inactive = active.groupBy("ads_id").agg(lit(0), F.max("since") - F.sum("weight"))
    daily_clicks = active.select("ads_id", "clicks", "weight").union(inactive)
    return histogram_quantiles(
        daily_clicks, ["ads_id"], "clicks", "weight", {"level": 50}
    )


def _compute_hourly_shares(history: DataFrame) -> DataFrame:
    """Compute each hour's weighted share of clicks across all ads."""
    clicks = F.sum(col("known") * col("weight"))
    hourly = history.groupBy("hour").agg(clicks.alias("clicks"))
    return hourly.select(
        "hour", (col("clicks") / history.agg(clicks).scalar()).alias("share")
    )


def forecast_clicks(clicks: DataFrame, day: str = DEFAULT_DAY) -> DataFrame:
    """Return actual and forecast clicks for each ad and hour of ``day``.

    The forecast uses only clicks that arrived before that day. The expected count is the ad's daily
    level times the hour's share. The forecast is the median of a Poisson distribution with that
    mean, which minimizes absolute error.
    """
    midnight = epoch_second(day)
    seconds_since_midnight = ms_to_epoch_second("ms") - midnight
    hourly_counts = materialize(
        clicks.groupBy(
            "ads_id",
            floor_div(seconds_since_midnight, DAY).alias("day"),
            floor_div(pmod(seconds_since_midnight, DAY), HOUR).alias("hour"),
        ).agg(
            count("*").alias("actual"),
            count_if(unix_seconds("arrived_at") < midnight).alias("known"),
        )
    )
    history = hourly_counts.where((col("day") < 0) & (col("known") > 0))
    history = history.join(_compute_day_weights(history), "day")
    return (
        _compute_daily_levels(history)
        .withColumn("hour", explode(sequence(lit(0), lit(23)).cast("array<long>")))
        .join(_compute_hourly_shares(history), "hour", "left")
        .join(hourly_counts.where(col("day") == 0), ["ads_id", "hour"], "left")
        .fillna(0, ["share", "actual"])
        .select(
            "ads_id",
            timestamp_seconds(col("hour") * HOUR + midnight).alias("hour_start"),
            "actual",
            floor(col("level") * col("share") + 1 / 3).cast("double").alias("forecast"),
        )
    )


def ad_click_forecast(
    spark: SparkSession, source: str, day: str = DEFAULT_DAY
) -> DataFrame:
    """Forecast each ad's hourly clicks for one day, alongside the actual counts."""
    return forecast_clicks(read_clicks(spark, source), day)
