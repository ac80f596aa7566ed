"""User blacklist: running counts per user, day and ad, threshold-based bans and click filtering."""

from __future__ import annotations

import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, unix_seconds, when

from footfall.functions.numbers import floor_div
from footfall.functions.times import UTC
from footfall.operators.frames import union_all
from footfall.operators.joins import join_dimension
from footfall.plans.ads import USER_AD_DAY_KEYS, count_clicks
from footfall.plans.fraud import BAN_THRESHOLD, peak_clicks
from footfall.sinks.folders import AppendTable
from footfall.sinks.keyed import KeyedTable
from footfall.sources.ad_log import is_click, parse_clicks, parse_records
from footfall.sources.schemas import AD_LOG, PRIOR_BANS
from footfall.sources.tables import read_table, stream_table
from footfall.streaming.ingest import click_table
from footfall.streaming.job import StreamJob
from footfall.workspace import ScratchSpace, run_concurrently

# A ban takes effect at the end of the arrival-time slot in which it was triggered.
SLOT_SECONDS = 5

_BEFORE_FIRST_BATCH = -1


def arrival_slot() -> Column:
    return floor_div(unix_seconds("arrived_at"), SLOT_SECONDS)


def _blacklist_member() -> Column:
    """Return the blacklist key, which is ``uid`` cast to a string."""
    return col("uid").cast("string")


def _user_ad_count_table(spark: SparkSession, folder: str) -> KeyedTable:
    schema = "uid long, click_date date, ads_id long, click_count long"
    path = f"{folder}/user_ad_counts"
    day = col("click_date")
    return KeyedTable(spark, path, schema, USER_AD_DAY_KEYS, day, bucket_by="uid")


def running_user_ad_counts(records: DataFrame, timezone: str = UTC) -> DataFrame:
    """Return a stream of updated click totals per user, day and ad, with no limit on lateness."""
    return count_clicks(parse_clicks(records, timezone), *USER_AD_DAY_KEYS)


def records_with_totals(records: DataFrame, timezone: str = UTC) -> DataFrame:
    """Union the parsed records and the user totals they update into a single stream.

    The blacklist filter needs both in the same batch, and separate queries would not stay in sync.
    """
    parsed = parse_records(records, zone=timezone).drop("ms")
    parsed = parsed.withColumn("value", when(~is_click(), col("value")))
    return union_all([parsed, running_user_ad_counts(records, timezone)])


def extract_totals(batch: DataFrame) -> DataFrame:
    """Return the totals from a batch of :func:`records_with_totals`."""
    return batch.where(col("click_count").isNotNull()).select(
        *USER_AD_DAY_KEYS, "click_count"
    )


def extract_clicks(batch: DataFrame) -> DataFrame:
    """Return the clicks from a batch of :func:`records_with_totals`."""
    return batch.where(is_click()).drop("click_count")


def find_slots_above_threshold(
    threshold: int, totals: DataFrame, clicks: DataFrame
) -> DataFrame:
    """Expand a batch's ``totals`` to one row per click ``slot`` that ended above the threshold."""
    latest_first = Window.partitionBy(*USER_AD_DAY_KEYS).orderBy(desc("slot"))
    later_click_count = F.sum("count").over(latest_first) - col("count")
    return (
        clicks.join(
            totals.where(col("click_count") > threshold), list(USER_AD_DAY_KEYS)
        )
        .groupBy(*totals.columns, arrival_slot().alias("slot"))
        .count()
        .withColumn("reached", col("click_count") - later_click_count)
        .where(col("reached") > threshold)
    )


def _ban_request_table(spark: SparkSession, folder: str) -> AppendTable:
    return AppendTable(spark, f"{folder}/ban_requests", "member string")


def request_bans(users: DataFrame, folder: str) -> None:
    """Queue a ban on each ``uid`` for the next batch of the job whose blacklist is in ``folder``.

    Any process may call this, whether or not the job is running.
    """
    requests = _ban_request_table(users.sparkSession, folder)
    requests.append(time.time_ns(), users.select(_blacklist_member().alias("member")))


class Blacklist:
    """Stores click counts and banned users. Bans are permanent and apply to all ads.

    External bans are flagged ``was_prior``. They come from :func:`request_bans` or from
    ``prior_bans``, which is reloaded on every startup.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        prior_bans: DataFrame | None,
        threshold: int,
    ):
        self.threshold = threshold
        self.counts = _user_ad_count_table(spark, folder)
        schema = "member string, was_prior boolean, last_free_slot long"
        self.members = KeyedTable(
            spark, f"{folder}/blacklist", schema, ["member"], bucket_by="member"
        )
        self._requests = _ban_request_table(spark, folder)
        self._taken_requests: set[int] = set()
        self._untaken_prior: list[DataFrame] = []
        if prior_bans is not None:
            prior_members = prior_bans.select(_blacklist_member().alias("member"))
            if self.members.last_batch() is None:
                self.members.upsert(
                    _BEFORE_FIRST_BATCH, self._from_outside(prior_members)
                )
            else:
                self._untaken_prior = [prior_members]

    def update(self, batch_id: int, totals: DataFrame) -> None:
        """Upsert a batch's ``totals`` and ban users above the threshold unless already banned."""
        stored_bans = self.members.matching(
            self._above(totals).select("member"), before=batch_id
        )
        self._store(batch_id, totals, stored_bans)

    @contextmanager
    def gate(
        self, batch_id: int, totals: DataFrame, clicks: DataFrame
    ) -> Iterator[DataFrame]:
        """Update as in :meth:`update` and yield ``clicks`` with a ``passed`` flag, true if the user
        was not banned at the start of the click's slot. Both steps share one blacklist lookup.
        """
        keyed = clicks.withColumn("member", _blacklist_member())
        is_allowed = coalesce(
            arrival_slot() <= col("last_free_slot"), col("was_prior").isNull()
        )
        with ScratchSpace() as scratch:
            stored_bans = scratch.cached(
                self.members.matching(keyed.select("member"), before=batch_id)
            )
            self._store(batch_id, totals, stored_bans, clicks)
            joined = join_dimension(
                keyed,
                stored_bans.union(self.members.changes(batch_id)),
                "member",
                "left",
            )
            yield joined.select(*clicks.columns, is_allowed.alias("passed"))

    def _above(self, totals: DataFrame) -> DataFrame:
        return totals.where(col("click_count") > self.threshold).withColumn(
            "member", _blacklist_member()
        )

    def _store(
        self,
        batch_id: int,
        totals: DataFrame,
        stored_bans: DataFrame,
        clicks: DataFrame | None = None,
    ) -> None:
        violations = self._above(totals).join(stored_bans, "member", "left_anti")
        run_concurrently(
            totals.sparkSession,
            lambda: self.counts.upsert(batch_id, totals),
            lambda: self._ban(batch_id, violations, clicks),
        )

    def _ban(
        self, batch_id: int, violations: DataFrame, clicks: DataFrame | None
    ) -> None:
        # A retried batch keeps the bans it already wrote; newer requests wait for the next batch.
        if self.members.holds(batch_id):
            return
        request_ids = sorted(set(self._requests.batch_ids()) - self._taken_requests)
        with ScratchSpace() as scratch:
            # Materialize violations so the planner sees their size and can avoid shuffling clicks.
            if clicks is not None and scratch.cached(violations).count():
                bans = self._crossing_slots(violations, clicks)
            else:
                bans = self._banned_at_once(violations.select("member").distinct())
            bans = bans.withColumn("was_prior", lit(False))
            if request_ids or self._untaken_prior:
                external_bans = self._newly_named(request_ids)
                bans = bans.join(external_bans, "member", "left_anti").unionByName(
                    external_bans
                )
            self.members.upsert(batch_id, bans)
        self._taken_requests.update(request_ids)
        self._untaken_prior = []

    def _newly_named(self, request_ids: list[int]) -> DataFrame:
        sources = self._requests.read_batches(request_ids), *self._untaken_prior
        users = union_all(sources).select("member").dropna().distinct()
        return self._from_outside(
            users.join(self.members.matching(users), "member", "left_anti")
        )

    def _from_outside(self, members: DataFrame) -> DataFrame:
        return self._banned_at_once(members).withColumn("was_prior", lit(True))

    @staticmethod
    def _banned_at_once(members: DataFrame) -> DataFrame:
        return members.withColumn("last_free_slot", lit(None).cast("long"))

    def _crossing_slots(self, violations: DataFrame, clicks: DataFrame) -> DataFrame:
        slots = find_slots_above_threshold(self.threshold, violations, clicks)
        return slots.groupBy("member").agg(F.min("slot").alias("last_free_slot"))


class UserAdCountsJob(StreamJob):
    """Maintains click counts per user, day and ad in a keyed table."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.counts = _user_ad_count_table(spark, self.folder)

    def transform(self, records: DataFrame) -> DataFrame:
        return running_user_ad_counts(records)

    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.counts.upsert(batch_id, batch)

    def result(self) -> DataFrame:
        return self.counts.read()


def user_ad_counts(
    spark: SparkSession, source: str, folder: str | None = None
) -> DataFrame:
    """Return the running click counts per user, day and ad."""
    return UserAdCountsJob(spark, folder).catch_up(stream_table(spark, source, AD_LOG))


class BlacklistJob(StreamJob):
    """Maintains the set of banned users, seeded from ``prior_bans``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        prior_bans: DataFrame | None = None,
        threshold: int = BAN_THRESHOLD,
    ):
        super().__init__(spark, folder)
        self.blacklist = Blacklist(spark, self.folder, prior_bans, threshold)

    def transform(self, records: DataFrame) -> DataFrame:
        return running_user_ad_counts(records)

    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.blacklist.update(batch_id, batch)

    def result(self) -> DataFrame:
        peaks = peak_clicks(self.blacklist.counts.read()).withColumn(
            "member", _blacklist_member()
        )
        members = self.blacklist.members.read().join(peaks, "member", "left")
        return members.select(
            col("member").alias("uid"), "was_prior", "peak_clicks"
        ).fillna(0)


def ad_blacklist(
    spark: SparkSession,
    source: str,
    folder: str | None = None,
    threshold: int = BAN_THRESHOLD,
) -> DataFrame:
    """Return banned users. Over ``threshold`` clicks on one ad in a day is a permanent ban."""
    job = BlacklistJob(spark, folder, read_table(spark, source, PRIOR_BANS), threshold)
    return job.catch_up(stream_table(spark, source, AD_LOG))


class BlacklistFilterJob(StreamJob):
    """Appends clicks that pass the blacklist filter. All clicks still count toward bans.

    Bans take effect on arrival-time slot boundaries rather than batch boundaries, so replays are
    deterministic.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        prior_bans: DataFrame | None = None,
        threshold: int = BAN_THRESHOLD,
    ):
        super().__init__(spark, folder)
        self.blacklist = Blacklist(spark, self.folder, prior_bans, threshold)
        self.passed = click_table(spark, f"{self.folder}/passed_clicks")

    def transform(self, records: DataFrame) -> DataFrame:
        return records_with_totals(records)

    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        with self.blacklist.gate(
            batch_id, extract_totals(batch), extract_clicks(batch)
        ) as clicks:
            self.passed.append(batch_id, clicks.where("passed"))

    def result(self) -> DataFrame:
        return self.passed.read()


def gated_ad_clicks(
    spark: SparkSession,
    source: str,
    folder: str | None = None,
    threshold: int = BAN_THRESHOLD,
) -> DataFrame:
    """Return ad clicks from users who were not yet banned when the click arrived."""
    job = BlacklistFilterJob(
        spark, folder, read_table(spark, source, PRIOR_BANS), threshold
    )
    return job.catch_up(stream_table(spark, source, AD_LOG))
