"""Raw ad log ingestion: parsing, deduplication, and consuming from the latest offset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from footfall.operators.frames import union_all
from footfall.sinks.folders import AppendTable
from footfall.sinks.keyed import KeyedTable
from footfall.sources.ad_log import (
    ARRIVAL_ORDER,
    CLICK_FIELDS,
    STATUS_OK,
    is_click,
    parse_clicks,
    parse_records,
)
from footfall.sources.schemas import AD_LOG
from footfall.sources.tables import read_table, stream_table
from footfall.streaming.job import StreamJob
from footfall.workspace import run_concurrently


def click_table(spark: SparkSession, path: str) -> AppendTable:
    """Return a table of parsed clicks with their log partition and offset."""
    schema = (
        "log_partition long, log_offset long,"
        " event_time timestamp, area string, city string, uid long, ads_id long"
    )
    return AppendTable(spark, path, schema)


def quarantine_table(spark: SparkSession, folder: str) -> AppendTable:
    """Return a job's table of malformed records, with their raw value and parse status."""
    schema = "log_partition long, log_offset long, arrived_at timestamp, value string, status string"
    return AppendTable(spark, f"{folder}/quarantine", schema)


class IngestJob(StreamJob):
    """Appends clicks to a typed table. Quarantines other records, or fails if ``strict``."""

    def __init__(
        self, spark: SparkSession, folder: str | None = None, strict: bool = False
    ):
        super().__init__(spark, folder)
        self.strict = strict
        self.clicks = click_table(spark, f"{self.folder}/clicks")
        self.quarantine = quarantine_table(spark, self.folder)

    def transform(self, records: DataFrame) -> DataFrame:
        parsed = parse_records(records, self.strict).drop(
            "ms", "local_second", "click_date"
        )
        return parsed.withColumn("value", when(~is_click(), col("value")))

    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self.clicks.append(batch_id, batch.where(is_click())),
            lambda: self.quarantine.append_if_any(batch_id, batch.where(~is_click())),
        )

    def result(self) -> DataFrame:
        stored = [
            self.clicks.read().withColumn("status", lit(STATUS_OK)),
            self.quarantine.read(),
        ]
        return union_all(stored).select(
            "log_partition", "log_offset", "status", *CLICK_FIELDS
        )


def ad_log_ingest(
    spark: SparkSession, source: str, folder: str | None = None, strict: bool = False
) -> DataFrame:
    """Parse each line of the ad log into a typed click, quarantining malformed lines."""
    return IngestJob(spark, folder, strict).catch_up(
        stream_table(spark, source, AD_LOG)
    )


class DedupJob(StreamJob):
    """Deduplicates clicks with no time limit, appending only the first arrival of each.

    ``dropDuplicates`` would keep an arbitrary duplicate within a batch, so an aggregation selects
    the first one. A click is new if all its occurrences have the same batch timestamp.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.clicks = click_table(spark, f"{self.folder}/clicks")

    def transform(self, records: DataFrame) -> DataFrame:
        return (
            parse_clicks(records)
            .withColumn("batch_time", current_timestamp())
            .groupBy(*CLICK_FIELDS)
            .agg(
                F.min(struct(*ARRIVAL_ORDER)).alias("first"),
                (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
            )
            .where("is_new")
            .select("first.log_partition", "first.log_offset", *CLICK_FIELDS)
        )

    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.clicks.append(batch_id, batch)

    def result(self) -> DataFrame:
        return self.clicks.read()


def stream_ad_dedup(
    spark: SparkSession, source: str, folder: str | None = None
) -> DataFrame:
    """Return the ad clicks with redelivered duplicates removed."""
    return DedupJob(spark, folder).catch_up(stream_table(spark, source, AD_LOG))


class LatestOffsetSubscription:
    """Consumes a file-based log from its current end, like Kafka's ``startingOffsets=latest``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        schema = "log_partition long, skip_through struct<arrived_at: timestamp, log_offset: long>"
        self._start = AppendTable(spark, f"{folder}/subscription", schema)

    def stream(self, source: str) -> DataFrame:
        """Stream ``source`` from after the offsets saved on this folder's first subscription."""
        position = struct("arrived_at", "log_offset")
        backlog = read_table(self.spark, source, AD_LOG).groupBy("log_partition")
        self._start.append(0, backlog.agg(F.max(position).alias("skip_through")))
        start_offsets = self._start.read()
        records = stream_table(self.spark, source, AD_LOG)
        earliest = start_offsets.agg(
            F.min(unix_micros("skip_through.arrived_at"))
        ).first()[0]
        if earliest is None:
            return records
        return (
            # A literal predicate is pushed down, so the scan skips the backlog via file statistics.
            records.where(col("arrived_at") >= timestamp_micros(lit(earliest)))
            .join(start_offsets, "log_partition", "left")
            .where(col("skip_through").isNull() | (position > col("skip_through")))
            .drop("skip_through")
        )


class ConsumptionJob(StreamJob):
    """Tracks the consumed offset range, record count and click count per log partition."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        schema = (
            "log_partition long, first_offset long, last_offset long,"
            " record_count long, click_count long"
        )
        self.consumed = KeyedTable(
            spark, f"{self.folder}/consumed", schema, ["log_partition"]
        )

    def transform(self, records: DataFrame) -> DataFrame:
        return (
            parse_records(records)
            .groupBy("log_partition")
            .agg(
                F.min("log_offset").alias("first_offset"),
                F.max("log_offset").alias("last_offset"),
                count("*").alias("record_count"),
                count_if(is_click()).alias("click_count"),
            )
        )

    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.consumed.upsert(batch_id, batch)

    def result(self) -> DataFrame:
        return self.consumed.read()


def consume_from_latest(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Consume the ad log from the checkpoint in ``folder``, or the latest offset on first run."""
    return ConsumptionJob(spark, folder).catch_up(
        LatestOffsetSubscription(spark, folder).stream(source)
    )
