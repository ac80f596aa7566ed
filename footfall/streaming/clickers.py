"""Per-user ad-click analysis: sessionization into click runs and heavy-hitter detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    flatten,
    inline,
    lit,
    row_number,
    struct,
    timestamp_millis,
    when,
)

from footfall.functions.numbers import floor_div
from footfall.functions.times import DAY, MINUTE, MS_PER_SECOND
from footfall.operators.ordered import with_run_start
from footfall.plans.ads import sum_clicks
from footfall.sinks.folders import SnapshotTable
from footfall.sinks.keyed import KeyedTable
from footfall.sources.ad_log import parse_clicks
from footfall.sources.schemas import AD_LOG
from footfall.sources.tables import stream_table
from footfall.streaming.job import StreamJob

MAX_GAP_MS = 5 * MINUTE * MS_PER_SECOND

_MS_PER_DAY = DAY * MS_PER_SECOND
_RUN_FIELDS = ("first", "last", "click_count", "ads")


def _merge_runs(intervals: DataFrame, *keys: str) -> DataFrame:
    return (
        with_run_start(intervals, keys, "first", "last", MAX_GAP_MS)
        .groupBy(*keys, col("run_start").alias("first"))
        .agg(
            F.max("last").alias("last"),
            F.sum("click_count").alias("click_count"),
            array_distinct(flatten(collect_list("ads"))).alias("ads"),
        )
    )


class ClickRunsJob(StreamJob):
    """Sessionizes each user's clicks into runs. A late click may extend a run or merge two.

    Runs are stored as one row per user and day, with at most 288 runs per row. Each batch
    rewrites the affected rows, and runs that cross midnight are merged on read.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, min_clicks: int = 5
    ):
        super().__init__(spark, folder)
        self.min_clicks = min_clicks
        self.days = KeyedTable(
            spark,
            f"{self.folder}/runs",
            "uid long, click_date date,"
            " runs array<struct<first: long, last: long, click_count: long, ads: array<long>>>",
            keys=["uid", "click_date"],
            day=col("click_date"),
            bucket_by="uid",
        )

    def transform(self, records: DataFrame) -> DataFrame:
        return parse_clicks(records).select("uid", "click_date", "ms", "ads_id")

    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        keys = self.days.keys
        new_intervals = batch.groupBy(
            *keys, floor_div("ms", MAX_GAP_MS).alias("slot")
        ).agg(
            F.min("ms").alias("first"),
            F.max("ms").alias("last"),
            count("*").alias("click_count"),
            collect_set("ads_id").alias("ads"),
        )
        stored = self.days.matching(batch.select(*keys), before=batch_id)
        intervals = new_intervals.drop("slot").unionByName(
            stored.select(*keys, inline("runs"))
        )
        runs = collect_list(struct(*_RUN_FIELDS)).alias("runs")
        self.days.upsert(
            batch_id, _merge_runs(intervals, *keys).groupBy(*keys).agg(runs)
        )

    def result(self) -> DataFrame:
        has_min_clicks = col("click_count") >= self.min_clicks
        padded_start = col("first") - MAX_GAP_MS
        padded_end = col("last") + MAX_GAP_MS
        near_midnight = floor_div(padded_start, _MS_PER_DAY) != floor_div(
            padded_end, _MS_PER_DAY
        )
        runs = (
            self.days.read()
            .select("uid", inline("runs"))
            .where(has_min_clicks | near_midnight)
        )
        return (
            _merge_runs(runs, "uid")
            .where(has_min_clicks)
            .select(
                "uid",
                timestamp_millis("first").alias("start_time"),
                timestamp_millis("last").alias("end_time"),
                "click_count",
                array_size("ads").cast("long").alias("ad_count"),
            )
        )


def stream_ad_click_runs(
    spark: SparkSession, source: str, folder: str | None = None
) -> DataFrame:
    """Return each user's runs of five or more ad clicks with no gap longer than five minutes."""
    return ClickRunsJob(spark, folder).catch_up(stream_table(spark, source, AD_LOG))


class HeavyClickersJob(StreamJob):
    """Finds users with at least ``1 / one_in`` of all clicks, using ``2 * one_in`` counters.

    Implements the mergeable Misra-Gries summary (Agarwal et al., "Mergeable Summaries", 2012). Each
    batch is merged into the counters; the top counters are retained and decremented by the largest
    evicted count. ``slack`` is the cumulative decrement (the error bound), and never exceeds the
    total clicks divided by the number of counters.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, one_in: int = 1000
    ):
        super().__init__(spark, folder)
        self.one_in = one_in
        schema = "uid long, click_count long, slack long, total_clicks long"
        self.counters = SnapshotTable(spark, f"{self.folder}/counters", schema)

    def transform(self, records: DataFrame) -> DataFrame:
        return parse_clicks(records).select("uid", lit(1).alias("click_count"))

    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        capacity = 2 * self.one_in
        stored = self.counters.read(before=batch_id)
        error_bound, total = stored.select("slack", "total_clicks").first() or (0, 0)
        merged = sum_clicks(batch.unionByName(stored.select(*batch.columns)), "uid")
        sort_order = [desc("click_count"), "uid"]
        rank = row_number().over(Window.orderBy(*sort_order))
        is_evicted = col("place") > capacity
        decrement = F.max(when(is_evicted, col("click_count")).otherwise(0)).over(
            Window.partitionBy()
        )
        top_counters = (
            merged.orderBy(*sort_order).limit(capacity + 1).withColumn("place", rank)
        )
        updated_counters = (
            top_counters.withColumn("cut", decrement)
            .where(~is_evicted)
            .select(
                "uid",
                (col("click_count") - col("cut")).alias("click_count"),
                (col("cut") + error_bound).alias("slack"),
                lit(total + batch.count()).cast("long").alias("total_clicks"),
            )
        )
        self.counters.replace(batch_id, updated_counters)

    def result(self) -> DataFrame:
        upper_bound = col("click_count") + col("slack")
        heavy_users = self.counters.read().where(
            upper_bound * self.one_in >= col("total_clicks")
        )
        return heavy_users.select(
            "uid", upper_bound.alias("click_estimate"), "total_clicks"
        )


def approx_heavy_ad_clickers(
    spark: SparkSession, source: str, folder: str | None = None
) -> DataFrame:
    """Return the approximate heavy hitters by ad clicks, without a counter for every user."""
    return HeavyClickersJob(spark, folder).catch_up(stream_table(spark, source, AD_LOG))
