"""Temporary bans: a user is unbanned on expiry and can be banned again.

Each ban determines which later clicks count, but iterating over a user's clicks sequentially would
put all of a bot's traffic into one task. Instead, all clicks that *could* trigger a ban are found
in parallel, and each iteration then selects one ban per user. A live batch is far shorter than a
ban and needs one iteration; a backlog needs one for each ban duration that it spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from footfall.functions.numbers import floor_div
from footfall.functions.times import DAY, MICROS_PER_SECOND
from footfall.operators.frames import union_all
from footfall.operators.joins import join_dimension
from footfall.operators.ranking import with_row_number
from footfall.plans.ads import USER_AD_DAY_KEYS, count_clicks
from footfall.plans.fraud import BAN_THRESHOLD
from footfall.sinks.keyed import KeyedTable
from footfall.sources.ad_log import ARRIVAL_ORDER, parse_clicks
from footfall.sources.schemas import AD_LOG
from footfall.sources.tables import stream_table
from footfall.streaming.job import StreamJob
from footfall.workspace import ScratchSpace, run_concurrently

_PRIOR_BAN_START = -(2**62)


class ExpiringBansJob(StreamJob):
    """Bans a user for ``ban_seconds`` from the click that takes a count above ``threshold``.

    A ban resets the user's counts and drops clicks that arrive while it is active. Counts are keyed
    by the end of the user's previous ban, so a reset needs no write. The ``ban`` column holds the
    triggering click, and times are epoch microseconds.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        threshold: int = BAN_THRESHOLD,
        ban_seconds: int = DAY,
    ):
        super().__init__(spark, folder)
        self.threshold = threshold
        self.ban_length = ban_seconds * MICROS_PER_SECOND
        self.bans = KeyedTable(
            spark,
            f"{self.folder}/bans",
            "uid long, dropped_clicks long,"
            " ban struct<arrived_at: long, log_partition: long, log_offset: long, ads_id: long>",
            keys=["uid", "ban"],
            merge={"dropped_clicks": F.sum},
            bucket_by="uid",
        )
        self.counts = KeyedTable(
            spark,
            f"{self.folder}/counts",
            "uid long, click_date date, ads_id long, free_from long, click_count long",
            keys=[*USER_AD_DAY_KEYS, "free_from"],
            day=col("click_date"),
            merge={"click_count": F.sum},
            bucket_by="uid",
        )

    def transform(self, records: DataFrame) -> DataFrame:
        clicks = parse_clicks(records).withColumn(
            "arrived_at", unix_micros("arrived_at")
        )
        return clicks.select(*USER_AD_DAY_KEYS, *ARRIVAL_ORDER)

    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        stored_bans = self.bans.matching(batch.select("uid"), before=batch_id)
        latest_bans = stored_bans.groupBy("uid").agg(F.max("ban").alias("ban"))
        with ScratchSpace() as scratch:
            candidates = self._triggers(
                self._while_free(batch, latest_bans), batch_id, scratch
            )
            bans = union_all([latest_bans, *self._pick_bans(candidates, scratch)])
            counts = count_clicks(self._while_free(batch, bans), *self.counts.keys)
            run_concurrently(
                self.spark,
                lambda: self.counts.upsert(batch_id, counts),
                lambda: self.bans.upsert(
                    batch_id, self._with_dropped_clicks(bans, batch)
                ),
            )

    def result(self) -> DataFrame:
        banned_at = timestamp_micros("ban.arrived_at").alias("banned_at")
        return self.bans.read().select("uid", banned_at, "ban.ads_id", "dropped_clicks")

    def _ban_end(self) -> Column:
        return col("ban.arrived_at") + self.ban_length

    def _while_free(self, clicks: DataFrame, bans: DataFrame) -> DataFrame:
        """Keep clicks after the user's latest ban, adding its expiry time as ``free_from``."""
        ban_ends = bans.groupBy("uid").agg(F.max(self._ban_end()).alias("free_from"))
        return (
            join_dimension(clicks, ban_ends, "uid", "left")
            .withColumn("free_from", coalesce("free_from", lit(_PRIOR_BAN_START)))
            .where(col("arrived_at") >= col("free_from"))
        )

    def _triggers(
        self, clicks: DataFrame, batch_id: int, scratch: ScratchSpace
    ) -> DataFrame:
        """Return clicks that trigger a ban if the user has no active ban from ``since`` onward."""
        keys = self.counts.keys
        batch_counts = count_clicks(clicks, *keys)
        stored = self.counts.matching(batch_counts.select(*keys), before=batch_id)
        exceeded = (
            batch_counts.join(
                stored.withColumnRenamed("click_count", "carried"), keys, "left"
            )
            .fillna(0, ["carried"])
            .where(col("carried") + col("click_count") > self.threshold)
        )
        flagged = scratch.table(
            join_dimension(clicks, exceeded.drop("click_count"), keys)
        )
        second = floor_div("arrived_at", MICROS_PER_SECOND)
        ranked = scratch.table(
            with_row_number(flagged, USER_AD_DAY_KEYS, second, ARRIVAL_ORDER)
        )
        window_starts = ranked.select(
            *USER_AD_DAY_KEYS,
            (col("number") + self.threshold).alias("number"),
            col("arrived_at").alias("opened_at"),
        )
        crosses_threshold = col("carried") + col("number") == self.threshold + 1
        since = coalesce("opened_at", when(crosses_threshold, col("free_from")))
        return scratch.table(
            ranked.join(window_starts, [*USER_AD_DAY_KEYS, "number"], "left")
            .select(
                "uid",
                since.alias("since"),
                struct(*ARRIVAL_ORDER, "ads_id").alias("ban"),
            )
            .where(col("since").isNotNull())
        )

    def _pick_bans(
        self, candidates: DataFrame, scratch: ScratchSpace
    ) -> list[DataFrame]:
        """Iteratively select each user's earliest candidate still valid after the previous ban."""
        selected_bans, eligible = [], candidates
        while True:
            earliest = eligible.groupBy("uid").agg(F.min("ban").alias("ban"))
            bans, metrics = scratch.measured_table(
                earliest, first_end=F.min(self._ban_end())
            )
            if metrics["first_end"] is None:
                return selected_bans
            selected_bans.append(bans)
            remaining = candidates.where(col("since") >= metrics["first_end"])
            ban_ends = bans.select("uid", self._ban_end().alias("free_from"))
            eligible = remaining.join(ban_ends, "uid").where(
                col("since") >= col("free_from")
            )

    def _with_dropped_clicks(self, bans: DataFrame, clicks: DataFrame) -> DataFrame:
        """Count the clicks dropped by each ban, using a range join binned by ban duration.

        A ban spans at most two bins, so each click joins to at most two bans.
        """
        period = floor_div("ban.arrived_at", self.ban_length)
        binned_bans = bans.withColumn("period", explode(array(period, period + 1)))
        binned_clicks = clicks.withColumn(
            "period", floor_div("arrived_at", self.ban_length)
        )
        is_after_trigger = struct(*ARRIVAL_ORDER, "ads_id") > col("ban")
        dropped = join_dimension(binned_clicks, binned_bans, ["uid", "period"]).where(
            is_after_trigger & (col("arrived_at") < self._ban_end())
        )
        return (
            union_all([bans, dropped.select("uid", "ban", "arrived_at")])
            .groupBy("uid", "ban")
            .agg(count("arrived_at").alias("dropped_clicks"))
        )


def stream_expiring_bans(
    spark: SparkSession, source: str, folder: str | None = None
) -> DataFrame:
    """Return each 24-hour ban triggered by the ad stream, with its dropped click count."""
    return ExpiringBansJob(spark, folder).catch_up(stream_table(spark, source, AD_LOG))
