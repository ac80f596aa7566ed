"""The real-time ad job, which maintains all five serving views from a single stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from footfall.functions.text import composite_key
from footfall.functions.times import UTC
from footfall.operators.frames import union_all
from footfall.plans.ads import LOCATION_AD_DAY_KEYS, USER_AD_DAY_KEYS, sum_clicks
from footfall.plans.fraud import BAN_THRESHOLD
from footfall.sinks.key_value import KeyValueMirror
from footfall.sources.ad_log import is_click, is_tick
from footfall.sources.schemas import AD_LOG, PRIOR_BANS
from footfall.sources.tables import read_table, stream_table
from footfall.streaming.ad_totals import LocationTotalsStore
from footfall.streaming.ad_windows import LastHourStore
from footfall.streaming.bans import (
    Blacklist,
    extract_clicks,
    records_with_totals,
    extract_totals,
)
from footfall.streaming.ingest import quarantine_table
from footfall.streaming.job import StreamJob
from footfall.workspace import run_concurrently

# Keys under which the serving layer looks up the five views.
USER_COUNTS_KEY = "UserAdsCount"
BLACKLIST_KEY = "blacklist"
DAILY_TOTALS_KEY = "date:area:city:ads"
TOP_ADS_KEY_PREFIX = "top3_ads_per_day"
LAST_HOUR_KEY = "last_hour_ads_click"


def _to_store_entries(
    df: DataFrame, store_key: Column | str, field: Column, content: Column
) -> DataFrame:
    return df.select(
        lit(store_key).alias("store_key"),
        field.cast("string").alias("field"),
        content.cast("string").alias("content"),
    )


def user_count_entries(counts: DataFrame) -> DataFrame:
    """Build entries mapping ``<uid>:<day>:<ad>`` to its click count."""
    return _to_store_entries(
        counts, USER_COUNTS_KEY, composite_key(*USER_AD_DAY_KEYS), col("click_count")
    )


def blacklist_entries(members: DataFrame) -> DataFrame:
    """Build one entry per banned user, with null content."""
    return _to_store_entries(members, BLACKLIST_KEY, col("member"), lit(None))


def daily_total_entries(totals: DataFrame) -> DataFrame:
    """Build entries mapping ``<day>:<area>:<city>:<ad>`` to its clicks, summing colliding keys."""
    by_key = sum_clicks(
        totals.withColumn("text", composite_key(*LOCATION_AD_DAY_KEYS)), "text"
    )
    return _to_store_entries(by_key, DAILY_TOTALS_KEY, col("text"), col("click_count"))


def top_ad_entries(top_ads: DataFrame) -> DataFrame:
    """Build entries mapping each area to its top ads, under one store key per day."""
    store_key = composite_key(lit(TOP_ADS_KEY_PREFIX), "click_date")
    return _to_store_entries(top_ads, store_key, col("area"), col("top_ads"))


def last_hour_entries(view: DataFrame) -> DataFrame:
    """Build entries mapping each ad to its per-minute click counts."""
    return _to_store_entries(view, LAST_HOUR_KEY, col("ads_id"), col("minute_counts"))


class RealtimeJob(StreamJob):
    """Maintains user counts, the blacklist, daily totals, top ads and last-hour counts.

    If ``gate`` is set, the last three exclude clicks from users who were already banned. If a
    ``mirror`` is given, each batch's changes are also replicated to a key-value store. Days and
    minutes use the time ``zone``, which must not change between runs on the same folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        prior_bans: DataFrame | None = None,
        gate: bool = False,
        threshold: int = BAN_THRESHOLD,
        mirror: KeyValueMirror | None = None,
        zone: str = UTC,
    ):
        super().__init__(spark, folder)
        self.gate = gate
        self.mirror = mirror
        self.zone = zone
        self.quarantine = quarantine_table(spark, self.folder)
        self.blacklist = Blacklist(spark, self.folder, prior_bans, threshold)
        self.places = LocationTotalsStore(spark, self.folder)
        self.last_hour = LastHourStore(spark, self.folder)

    def transform(self, records: DataFrame) -> DataFrame:
        return records_with_totals(records, self.zone).drop("event_time")

    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        clicks = extract_clicks(batch)
        totals = extract_totals(batch)
        timed_events = batch.where(is_click() | is_tick())
        malformed = batch.where(~is_click() & ~is_tick())

        def update_with_ban_filter() -> None:
            with self.blacklist.gate(batch_id, totals, clicks) as flagged:
                self._update_ad_views(batch_id, flagged, timed_events)

        updates = [lambda: self.quarantine.append_if_any(batch_id, malformed)]
        if self.gate:
            updates.append(update_with_ban_filter)
        else:
            all_passed = clicks.withColumn("passed", lit(True))
            updates.append(lambda: self.blacklist.update(batch_id, totals))
            updates.append(
                lambda: self._update_ad_views(batch_id, all_passed, timed_events)
            )
        run_concurrently(self.spark, *updates)
        if self.mirror:
            self._send_changes(self.mirror, batch_id)

    def result(self) -> DataFrame:
        """Return the five views in the serving schema: ``store_key``, ``field``, ``content``."""
        views = (
            user_count_entries(self.blacklist.counts.read()),
            blacklist_entries(self.blacklist.members.read()),
            daily_total_entries(self.places.totals.read()),
            top_ad_entries(self.places.top_ads.read()),
            last_hour_entries(self.last_hour.view.read()),
        )
        return union_all(views)

    def _update_ad_views(
        self, batch_id: int, flagged: DataFrame, timed_events: DataFrame
    ) -> None:
        run_concurrently(
            self.spark,
            lambda: self.places.add(batch_id, flagged.where("passed")),
            lambda: self.last_hour.slide(batch_id, flagged, timed_events),
        )

    def _writer(self, streams: tuple[DataFrame, ...]) -> DataStreamWriter:
        # Prior bans are not part of any batch, so replicate the full blacklist on every start.
        if self.mirror:
            self.mirror.add_members(blacklist_entries(self.blacklist.members.read()))
        return super()._writer(streams)

    def _send_changes(self, mirror: KeyValueMirror, batch_id: int) -> None:
        totals = self.places.totals
        view = self.last_hour.view
        affected_totals = totals.matching(
            totals.changes(batch_id).select("click_date", "ads_id")
        )
        changed_entries = (
            user_count_entries(self.blacklist.counts.changes(batch_id)),
            daily_total_entries(affected_totals),
            top_ad_entries(self.places.top_ads.changes(batch_id)),
            last_hour_entries(view.read()),
        )
        expired_ads = view.read(before=batch_id).join(
            view.read(), "ads_id", "left_anti"
        )
        mirror.add_members(blacklist_entries(self.blacklist.members.changes(batch_id)))
        mirror.set_fields(union_all(changed_entries))
        mirror.remove_fields(last_hour_entries(expired_ads))


def ad_realtime_job(
    spark: SparkSession, source: str, folder: str | None = None, gate: bool = False
) -> DataFrame:
    """Build the serving views: user counts, blacklist, daily totals, top ads, last-hour counts."""
    job = RealtimeJob(spark, folder, read_table(spark, source, PRIOR_BANS), gate)
    return job.catch_up(stream_table(spark, source, AD_LOG))


def ad_realtime_gated_job(
    spark: SparkSession, source: str, folder: str | None = None
) -> DataFrame:
    """Build the serving views, excluding already banned users' clicks from the ad views."""
    return ad_realtime_job(spark, source, folder, gate=True)


def ad_realtime_local_days(
    spark: SparkSession, source: str, folder: str | None = None, zone: str = "+08:00"
) -> DataFrame:
    """Build the serving views in the shop's time ``zone``, given as a UTC offset or region ID."""
    job = RealtimeJob(spark, folder, read_table(spark, source, PRIOR_BANS), zone=zone)
    return job.catch_up(stream_table(spark, source, AD_LOG))
