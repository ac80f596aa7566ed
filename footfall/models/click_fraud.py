"""Click fraud scoring, trained on labels from manual reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, log1p

from footfall.functions.times import MINUTE, MS_PER_SECOND
from footfall.models.classifier import fit_and_score
from footfall.plans.ads import USER_AD_DAY_KEYS, count_clicks
from footfall.plans.fraud import aggregate_clicks_by_timestamp
from footfall.plans.graphs import summarise_synchronised_accounts
from footfall.sources.ad_log import read_clicks
from footfall.sources.schemas import FRAUD_REVIEWS
from footfall.sources.tables import read_table
from footfall.workspace import materialize

HOLDOUT_MODULUS = 5

# Users can share fewer time slots than this by coincidence.
MIN_SYNCHRONIZED_SLOTS = 2


def _count_synchronized_slots(clicks: DataFrame) -> DataFrame:
    """Return the maximum number of time slots each user shares with any single other user."""
    members = summarise_synchronised_accounts(clicks, MIN_SYNCHRONIZED_SLOTS).members
    return members.select("member", "most_shared").toDF("uid", "times_in_step")


def build_clicker_features(clicks: DataFrame) -> DataFrame:
    """Build per-user count features for fraud detection.

    Click volume and velocity indicate bots, rapid location changes indicate proxies, and
    synchronized clicks indicate fraud rings.
    """
    clicks = materialize(clicks.select(*USER_AD_DAY_KEYS, "ms", "area"))
    volume_features = (
        count_clicks(clicks, *USER_AD_DAY_KEYS)
        .groupBy("uid")
        .agg(
            F.sum("click_count").alias("click_count"),
            F.max("click_count").alias("peak_clicks"),
            count("*").alias("ad_days"),
        )
    )
    gap_seconds = (col("ms") - col("previous.ms")) / MS_PER_SECOND
    area_changed = col("area") != col("previous.area")
    velocity_features = (
        aggregate_clicks_by_timestamp(clicks)
        .groupBy("uid")
        .agg(
            count_if(gap_seconds <= 5).alias("instant_clicks"),
            count_if(gap_seconds <= MINUTE).alias("quick_clicks"),
        )
    )
    location_features = (
        aggregate_clicks_by_timestamp(clicks.where(col("area") != ""))
        .groupBy("uid")
        .agg(
            count_if(area_changed).alias("moves"),
            count_if(area_changed & (gap_seconds <= 5 * MINUTE)).alias("hops"),
        )
    )
    features = volume_features.join(velocity_features, "uid").join(
        location_features, "uid", "left"
    )
    return features.join(_count_synchronized_slots(clicks), "uid", "left").fillna(0)


def score_clickers(clicks: DataFrame, reviews: DataFrame) -> DataFrame:
    """Predict each clicker's fraud probability, holding out every fifth user ID for testing."""
    counts = build_clicker_features(clicks)
    features = {f"log_{name}": log1p(name) for name in counts.columns if name != "uid"}
    labels = reviews.withColumnRenamed("user_id", "uid")
    users = counts.withColumns(
        {**features, "held_out": col("uid") % HOLDOUT_MODULUS == 0}
    )
    users = materialize(users.join(labels, "uid", "left"))
    training = users.where(~col("held_out") & col("is_fraud").isNotNull())
    scored = fit_and_score(
        users, training, key="uid", label="is_fraud", numeric=[*features]
    )
    return scored.select("uid", "click_count", "held_out", "is_fraud", "score")


def click_fraud_model(spark: SparkSession, source: str) -> DataFrame:
    """Predict each ad clicker's fraud probability from their click behaviour."""
    return score_clickers(
        read_clicks(spark, source), read_table(spark, source, FRAUD_REVIEWS)
    )
