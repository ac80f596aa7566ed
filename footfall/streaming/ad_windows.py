"""One-hour sliding windows over ad clicks, with a ten-second slide interval.

Spark's sliding ``window`` would copy every click into 360 windows. Instead, clicks are counted once
per ten-second *pane*, and a window is the sum of 360 panes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    unix_seconds,
)

from footfall.functions.numbers import floor_div
from footfall.functions.times import (
    HOUR,
    epoch_to_date,
    format_hour_minute,
    ms_to_epoch_second,
)
from footfall.operators.frames import union_all
from footfall.operators.ordered import with_rolling_sum
from footfall.plans.ads import count_clicks, minute_counts_json, sum_clicks
from footfall.sinks.folders import SnapshotTable
from footfall.sinks.keyed import KeyedTable
from footfall.sources.ad_log import is_click, is_tick, parse_clicks, parse_records
from footfall.sources.schemas import AD_LOG
from footfall.sources.tables import stream_table
from footfall.streaming.job import StreamJob

PANE_SECONDS = 10
PANES_PER_WINDOW = HOUR // PANE_SECONDS


class LastHourStore:
    """Stores the panes and each ad's clicks per minute for the latest hour of arrival time."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = "pane long, ads_id long, minute string, click_count long"
        self.panes = SnapshotTable(spark, f"{folder}/last_hour_panes", schema)
        schema = "ads_id long, minute_counts string, click_count long"
        self.view = SnapshotTable(spark, f"{folder}/last_hour", schema)

    def slide(self, batch_id: int, clicks: DataFrame, moments: DataFrame) -> None:
        """Advance the window to the latest arrival time in ``moments`` (all clicks and ticks).

        Only ``clicks`` flagged ``passed`` are counted. They are scanned once, and only within
        the window.
        """
        pane = floor_div(unix_seconds("arrived_at"), PANE_SECONDS).alias("pane")
        stored = self.panes.read(before=batch_id)
        max_pane = (
            union_all([moments.select(pane), stored]).agg(F.max("pane")).first()[0]
        )
        last_pane = lit(max_pane).cast("long")
        first_pane = last_pane - (PANES_PER_WINDOW - 1)
        # Filter on the raw column so that Spark can prune older data from a cached batch.
        is_recent = col("arrived_at") >= timestamp_seconds(first_pane * PANE_SECONDS)
        new_clicks = clicks.where(is_recent).select(
            pane,
            "ads_id",
            format_hour_minute("local_second").alias("minute"),
            col("passed").cast("long").alias("click_count"),
        )
        # Store the last pane even if it has no clicks, so that the window never moves backward.
        sentinel = clicks.sparkSession.range(1, numPartitions=1).select(
            last_pane.alias("pane"), lit(0).alias("click_count")
        )
        in_window = union_all([new_clicks, stored, sentinel]).where(
            col("pane") >= first_pane
        )
        self.panes.replace(batch_id, sum_clicks(in_window, "pane", "ads_id", "minute"))
        non_empty_panes = self.panes.read().where(col("click_count") > 0)
        self.view.replace(batch_id, minute_counts_json(non_empty_panes))


class LastHourJob(StreamJob):
    """Maintains click counts per ad and event-time minute over the last hour of arrival time."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.last_hour = LastHourStore(spark, self.folder)

    def transform(self, records: DataFrame) -> DataFrame:
        events = parse_records(records).where(is_click() | is_tick())
        return events.select(
            "arrived_at", "local_second", "ads_id", is_click().alias("passed")
        )

    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.last_hour.slide(batch_id, clicks=batch, moments=batch)

    def result(self) -> DataFrame:
        return self.last_hour.view.read()


def last_hour_ad_clicks(
    spark: SparkSession, source: str, folder: str | None = None
) -> DataFrame:
    """Return each ad's clicks per minute over the last hour, as JSON."""
    return LastHourJob(spark, folder).catch_up(stream_table(spark, source, AD_LOG))


class BusiestHourJob(StreamJob):
    """Tracks each ad's peak event-time window, with no limit on lateness.

    Counts only increase, so the stored peak is compared only with windows affected by the batch.
    The earliest peak window ends on a non-empty pane, so only those are candidate window ends.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.panes = KeyedTable(
            spark,
            f"{self.folder}/panes",
            "ads_id long, hour long, pane long, click_count long",
            keys=["ads_id", "hour", "pane"],
            day=epoch_to_date(col("hour") * HOUR),
            merge={"click_count": F.sum},
        )
        self.peaks = KeyedTable(
            spark,
            f"{self.folder}/peaks",
            "ads_id long, best struct<clicks: long, earliness: long>, total_clicks long",
            keys=["ads_id"],
            merge={"best": F.max, "total_clicks": F.sum},
        )

    def transform(self, records: DataFrame) -> DataFrame:
        epoch_second = ms_to_epoch_second("ms")
        return parse_clicks(records).select(
            "ads_id",
            floor_div(epoch_second, HOUR).alias("hour"),
            floor_div(epoch_second, PANE_SECONDS).alias("pane"),
        )

    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.panes.upsert(batch_id, count_clicks(batch, *self.panes.keys))
        batch_panes = self.panes.changes(batch_id).withColumn(
            "fresh_clicks", col("click_count")
        )
        adjacent_hours = explode(sequence(col("hour") - 1, col("hour") + 1)).alias(
            "hour"
        )
        stored = self.panes.matching(
            batch_panes.select("ads_id", adjacent_hours), before=batch_id
        )
        panes = union_all([batch_panes, stored])
        windows = with_rolling_sum(
            panes, ["ads_id"], "pane", "click_count", PANES_PER_WINDOW, "clicks"
        )
        peaks = windows.groupBy("ads_id").agg(
            F.max(struct("clicks", (-col("pane")).alias("earliness"))).alias("best"),
            F.sum("fresh_clicks").alias("total_clicks"),
        )
        self.peaks.upsert(batch_id, peaks)

    def result(self) -> DataFrame:
        window_end = timestamp_seconds((1 - col("best.earliness")) * PANE_SECONDS)
        return self.peaks.read().select(
            "ads_id",
            col("best.clicks").alias("peak_clicks"),
            window_end.alias("window_end"),
            "total_clicks",
        )


def ad_busiest_hour(
    spark: SparkSession, source: str, folder: str | None = None
) -> DataFrame:
    """Return the one-hour sliding window with the most clicks for each ad."""
    return BusiestHourJob(spark, folder).catch_up(stream_table(spark, source, AD_LOG))
