"""Running ad-click aggregates: location totals, top ads, finalized daily totals and audiences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, unix_date, unix_seconds

from footfall.functions.times import DAY, HOUR
from footfall.plans.ads import (
    LOCATION_AD_DAY_KEYS,
    count_clicks,
    top_ads_json,
    sum_clicks,
)
from footfall.sinks.keyed import KeyedTable
from footfall.sources.actions import user_profiles
from footfall.sources.ad_log import parse_clicks
from footfall.sources.schemas import AD_LOG, USERS
from footfall.sources.tables import read_table, stream_table
from footfall.streaming.ingest import click_table
from footfall.streaming.job import StreamJob
from footfall.workspace import ScratchSpace, run_concurrently


class LocationTotalsStore:
    """Stores click totals per day, area, city and ad, and the daily top ads per area."""

    def __init__(self, spark: SparkSession, folder: str):
        day = col("click_date")
        schema = (
            "click_date date, area string, city string, ads_id long, click_count long"
        )
        self.totals = KeyedTable(
            spark, f"{folder}/daily_totals", schema, LOCATION_AD_DAY_KEYS, day
        )
        schema = "click_date date, area string, top_ads string"
        self.top_ads = KeyedTable(
            spark, f"{folder}/top_ads", schema, ["click_date", "area"], day
        )

    def add(self, batch_id: int, clicks: DataFrame) -> None:
        """Add a batch's clicks to the totals and :meth:`rank`, for jobs without running totals."""
        with ScratchSpace() as scratch:
            counts = scratch.cached(count_clicks(clicks, *LOCATION_AD_DAY_KEYS))
            stored = self.totals.matching(
                counts.select(*LOCATION_AD_DAY_KEYS), before=batch_id
            )
            self.totals.upsert(
                batch_id, sum_clicks(counts.unionByName(stored), *LOCATION_AD_DAY_KEYS)
            )
            self.rank(batch_id, added=counts)

    def rank(self, batch_id: int, added: DataFrame | None = None) -> None:
        """Recompute the top ads from the full totals of each day and area affected by a batch.

        Pass the batch's incremental counts as ``added`` to avoid reading back its writes.
        """
        if added is None:
            counts = self.totals.matching(
                self.totals.changes(batch_id).select(*self.top_ads.keys)
            )
        else:
            stored = self.totals.matching(
                added.select(*self.top_ads.keys), before=batch_id
            )
            counts = added.unionByName(stored)
        self.top_ads.upsert(batch_id, top_ads_json(counts))


class DailyTotalsJob(StreamJob):
    """Maintains click counts per event date, area, city and ad, with no limit on lateness."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.places = LocationTotalsStore(spark, self.folder)

    def transform(self, records: DataFrame) -> DataFrame:
        return count_clicks(parse_clicks(records), *LOCATION_AD_DAY_KEYS)

    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.places.totals.upsert(batch_id, batch)

    def result(self) -> DataFrame:
        return self.places.totals.read()


def daily_ad_clicks(
    spark: SparkSession, source: str, folder: str | None = None
) -> DataFrame:
    """Return the running click totals per day, area, city and ad."""
    return DailyTotalsJob(spark, folder).catch_up(stream_table(spark, source, AD_LOG))


class TopAdsJob(DailyTotalsJob):
    """Maintains daily totals and derives the top three ads by clicks per day and area."""

    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        super().store_batch(batch, batch_id)
        self.places.rank(batch_id)

    def result(self) -> DataFrame:
        return self.places.top_ads.read()


def top_ads_per_area(
    spark: SparkSession, source: str, folder: str | None = None
) -> DataFrame:
    """Return the top three ads by clicks per day and area, as JSON."""
    return TopAdsJob(spark, folder).catch_up(stream_table(spark, source, AD_LOG))


class FinalizedDailyTotalsJob(StreamJob):
    """Maintains daily totals that are finalized ``grace_seconds`` after the end of the day.

    Lateness is based on each click's arrival time rather than a watermark, which a single
    far-future click would advance past every open day. Batches increment the stored totals, so
    the Spark query is stateless.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, grace_seconds: int = HOUR
    ):
        super().__init__(spark, folder)
        self.grace = grace_seconds
        self.late_clicks = click_table(spark, f"{self.folder}/late_clicks")
        self.totals = KeyedTable(
            spark,
            f"{self.folder}/totals",
            "click_date date, ads_id long, click_count long, late_count long",
            keys=["click_date", "ads_id"],
            day=col("click_date"),
            merge={"click_count": F.sum, "late_count": F.sum},
        )

    def transform(self, records: DataFrame) -> DataFrame:
        cutoff = (unix_date("click_date").cast("long") + 1) * DAY + self.grace
        return parse_clicks(records).withColumn(
            "is_late", unix_seconds("arrived_at") >= cutoff
        )

    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(*self.totals.keys).agg(
            count_if(~col("is_late")).alias("click_count"),
            count_if("is_late").alias("late_count"),
        )
        run_concurrently(
            self.spark,
            lambda: self.late_clicks.append_if_any(batch_id, batch.where("is_late")),
            lambda: self.totals.upsert(batch_id, counts),
        )

    def result(self) -> DataFrame:
        return self.totals.read()


def daily_ad_clicks_closed_days(
    spark: SparkSession, source: str, folder: str | None = None
) -> DataFrame:
    """Return daily ad totals with a one-hour grace period, counting late clicks separately."""
    return FinalizedDailyTotalsJob(spark, folder).catch_up(
        stream_table(spark, source, AD_LOG)
    )


class AudienceJob(StreamJob):
    """Maintains click counts per ad, age band and gender.

    Each batch is pre-aggregated by user and ad so that bot traffic cannot skew the profile join.
    """

    def __init__(
        self, spark: SparkSession, users: DataFrame, folder: str | None = None
    ):
        super().__init__(spark, folder)
        self.profiles = user_profiles(users)
        self.totals = KeyedTable(
            spark,
            f"{self.folder}/audience_totals",
            "ads_id long, known boolean, age_band int, gender string, click_count long",
            keys=["ads_id", "known", "age_band", "gender"],
            merge={"click_count": F.sum},
        )

    def transform(self, records: DataFrame) -> DataFrame:
        return parse_clicks(records).select("uid", "ads_id")

    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        enriched_counts = (
            count_clicks(batch, "uid", "ads_id")
            .join(self.profiles, col("uid") == col("user_id"), "left")
            .withColumn("known", col("user_id").isNotNull())
        )
        self.totals.upsert(batch_id, sum_clicks(enriched_counts, *self.totals.keys))

    def result(self) -> DataFrame:
        return self.totals.read()


def stream_ad_audience(
    spark: SparkSession, source: str, folder: str | None = None
) -> DataFrame:
    """Join the ad stream to user profiles and return click totals per ad, age band and gender."""
    job = AudienceJob(spark, read_table(spark, source, USERS), folder)
    return job.catch_up(stream_table(spark, source, AD_LOG))
