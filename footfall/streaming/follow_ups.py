"""Match events to their follow-ups: ad clicks to shop visits, and orders to payments.

Arbitrarily late data is accepted, so a stream-stream join would need unbounded state and would
produce every pair of events for a hot key. Instead, these jobs aggregate follow-ups per key and
time slot, and re-evaluate an event whenever its slot's aggregate changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    timestamp_seconds,
    when,
)

from footfall.functions.actions import has_payment, has_order
from footfall.functions.numbers import floor_div
from footfall.functions.times import (
    MINUTE,
    MS_PER_SECOND,
    epoch_to_date,
    ms_to_epoch_second,
)
from footfall.operators.frames import union_all
from footfall.operators.joins import (
    build_follow_up_coverage,
    has_follow_up,
    join_dimension,
)
from footfall.sinks.folders import SnapshotTable
from footfall.sinks.keyed import KeyedTable
from footfall.sources.actions import filter_session_actions, filter_timed_actions
from footfall.sources.ad_log import parse_clicks
from footfall.sources.schemas import ACTIONS, AD_LOG
from footfall.sources.tables import stream_table
from footfall.streaming.job import StreamJob
from footfall.workspace import ScratchSpace, run_concurrently

LANDING_WINDOW_MS = 5 * MINUTE * MS_PER_SECOND
PAYMENT_TIMEOUT_SECONDS = 30 * MINUTE


def _follow_up_table(
    spark: SparkSession, path: str, key: str, key_type: str, day: Column
) -> KeyedTable:
    schema = f"{key} {key_type}, slot long, until long, since long"
    merge = {"until": F.max, "since": F.min}
    return KeyedTable(spark, path, schema, [key, "slot"], day, merge, bucket_by=key)


def _flag_followed_events(
    events: DataFrame, coverage: KeyedTable, time_col: str
) -> DataFrame:
    """Add a ``followed`` flag: whether the stored coverage shows a follow-up for the event."""
    matched_coverage = coverage.matching(events.select(*coverage.keys))
    joined = join_dimension(events, matched_coverage, coverage.keys, "left")
    return joined.select(*events.columns, has_follow_up(time_col).alias("followed"))


class LandingsJob(StreamJob):
    """Maintains per-ad counts of clicks followed by a shop action from the same user."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        day = epoch_to_date(ms_to_epoch_second(col("slot") * LANDING_WINDOW_MS))
        self.visits = _follow_up_table(
            spark, f"{self.folder}/visits", "uid", "long", day
        )
        self.waiting = KeyedTable(
            spark,
            f"{self.folder}/waiting_clicks",
            "uid long, slot long, ms long, ads_id long, waiting long",
            keys=["uid", "slot", "ms", "ads_id"],
            day=day,
            merge={"waiting": F.sum},
            bucket_by="uid",
        )
        self.totals = KeyedTable(
            spark,
            f"{self.folder}/landings",
            "ads_id long, click_count long, landed_count long",
            keys=["ads_id"],
            merge={"click_count": F.sum, "landed_count": F.sum},
        )

    def transform(self, records: DataFrame, actions: DataFrame) -> DataFrame:
        visits = filter_timed_actions(actions).select(
            col("user_id").alias("uid"), (col("second") * MS_PER_SECOND).alias("ms")
        )
        return union_all([parse_clicks(records).select("uid", "ms", "ads_id"), visits])

    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        is_ad = col("ads_id").isNotNull()
        coverage = build_follow_up_coverage(
            batch.where(~is_ad), ["uid"], "ms", LANDING_WINDOW_MS
        )
        self.visits.upsert(batch_id, coverage)
        changed_keys = self.visits.changes(batch_id).select(*self.visits.keys)
        new_clicks = batch.where(is_ad).withColumn(
            "slot", floor_div("ms", LANDING_WINDOW_MS)
        )
        clicks = (
            union_all(
                [new_clicks, self.waiting.matching(changed_keys, before=batch_id)]
            )
            .groupBy(*self.waiting.keys)
            .agg(
                count_if(col("waiting").isNull()).alias("fresh"),
                F.sum(coalesce("waiting", lit(1))).alias("unlanded"),
            )
        )
        landed_count = when(col("followed"), col("unlanded")).otherwise(0)
        with ScratchSpace() as scratch:
            flagged = scratch.table(
                _flag_followed_events(clicks, self.visits, "ms")
                .withColumn("landed", landed_count)
                .withColumn("waiting", col("fresh") - col("landed"))
            )
            totals = flagged.groupBy("ads_id").agg(
                F.sum("fresh").alias("click_count"),
                F.sum("landed").alias("landed_count"),
            )
            run_concurrently(
                self.spark,
                lambda: self.waiting.upsert(
                    batch_id, flagged.where(col("waiting") != 0)
                ),
                lambda: self.totals.upsert(batch_id, totals),
            )

    def result(self) -> DataFrame:
        rate = col("landed_count") / col("click_count")
        return self.totals.read().withColumn("landing_rate", rate)


def stream_ad_landings(
    spark: SparkSession, source: str, folder: str | None = None
) -> DataFrame:
    """Count, per ad, the clicks whose user visits the shop within five minutes."""
    streams = (stream_table(spark, source, table) for table in (AD_LOG, ACTIONS))
    return LandingsJob(spark, folder).catch_up(*streams)


class AbandonedOrdersJob(StreamJob):
    """Maintains an alert for each order with no payment in its session within 30 minutes.

    The clock is the maximum event time seen so far. Unpaid orders stay ``pending`` until it passes
    their deadline, and a late-arriving payment retracts the alert.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        day = epoch_to_date(col("slot") * PAYMENT_TIMEOUT_SECONDS)
        schema = (
            "session_id string, slot long, second long, user_id long, order_count long"
        )
        keys = ["session_id", "slot", "second"]
        self.payments = _follow_up_table(
            spark, f"{self.folder}/payments", "session_id", "string", day
        )
        self.clock = SnapshotTable(spark, f"{self.folder}/clock", "second long")
        self.pending = SnapshotTable(spark, f"{self.folder}/pending_orders", schema)
        self.alerts = KeyedTable(
            spark, f"{self.folder}/alerts", schema, keys, day, bucket_by="session_id"
        )

    def transform(self, actions: DataFrame) -> DataFrame:
        flags = (has_order().alias("orders"), has_payment().alias("pays"))
        return filter_session_actions(actions).select(
            "session_id", "second", "user_id", *flags
        )

    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        event_times = batch.select("second").union(self.clock.read(before=batch_id))
        coverage = build_follow_up_coverage(
            batch.where("pays"), ["session_id"], "second", PAYMENT_TIMEOUT_SECONDS
        )
        run_concurrently(
            self.spark,
            lambda: self.clock.replace(
                batch_id, event_times.agg(F.max("second").alias("second"))
            ),
            lambda: self.payments.upsert(batch_id, coverage),
        )
        is_overdue = (
            col("second") + PAYMENT_TIMEOUT_SECONDS < self.clock.read().first().second
        )
        is_unpaid = ~col("followed")
        with ScratchSpace() as scratch:
            orders = self._open_orders(batch, batch_id)
            flagged = scratch.table(
                _flag_followed_events(orders, self.payments, "second")
            )
            alerts = flagged.where(
                (is_overdue & is_unpaid) | col("alerted")
            ).withColumn(
                "order_count", when(is_unpaid, col("order_count")).otherwise(0)
            )
            run_concurrently(
                self.spark,
                lambda: self.pending.replace(
                    batch_id, flagged.where(is_unpaid & ~is_overdue)
                ),
                lambda: self.alerts.upsert(batch_id, alerts),
            )

    def result(self) -> DataFrame:
        order_time = timestamp_seconds("second").alias("order_time")
        active_alerts = self.alerts.read().where(col("order_count") > 0)
        return active_alerts.select("session_id", order_time, "user_id", "order_count")

    def _open_orders(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return new orders, pending orders, and ``alerted`` orders affected by this batch."""
        new_orders = batch.where("orders").withColumns(
            {
                "slot": floor_div("second", PAYMENT_TIMEOUT_SECONDS),
                "order_count": lit(1),
            }
        )
        affected_keys = union_all([new_orders, self.payments.changes(batch_id)]).select(
            *self.payments.keys
        )
        alerted = self.alerts.matching(affected_keys, before=batch_id).withColumn(
            "alerted", lit(True)
        )
        return (
            union_all([new_orders, self.pending.read(before=batch_id), alerted])
            .groupBy(*self.alerts.keys)
            .agg(
                F.min("user_id").alias("user_id"),
                F.sum("order_count").alias("order_count"),
                (count("alerted") > 0).alias("alerted"),
            )
        )


def stream_abandoned_orders(
    spark: SparkSession, source: str, folder: str | None = None
) -> DataFrame:
    """Return orders with no payment in the same session within 30 minutes."""
    return AbandonedOrdersJob(spark, folder).catch_up(
        stream_table(spark, source, ACTIONS)
    )
