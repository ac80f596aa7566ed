"""Read and parse ad-click log records, whose ``value`` has the format ``ms area city uid ads_id``.

The transformations support both batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    format_string,
    get,
    raise_error,
    split,
    struct,
    timestamp_millis,
    when,
)

from footfall.functions.numbers import parse_long
from footfall.functions.times import (
    MS_PER_SECOND,
    UTC,
    epoch_to_date,
    epoch_second,
    to_local_second,
    ms_to_epoch_second,
)
from footfall.operators.frames import union_all, with_pushdown_barrier
from footfall.sources.schemas import AD_LOG
from footfall.sources.tables import read_table

STATUS_OK = "ok"
END_OF_VALID_MS = epoch_second("2100-01-01") * MS_PER_SECOND

ARRIVAL_ORDER = ("arrived_at", "log_partition", "log_offset")
CLICK_FIELDS = ("event_time", "area", "city", "uid", "ads_id")


def parse_records(
    records: DataFrame, strict: bool = False, zone: str = UTC
) -> DataFrame:
    """Parse each record, adding a ``status`` and, if it is ``ok``, the click fields.

    Error statuses are ``short`` (fewer than five fields), ``number`` (an id or the timestamp is not
    a 64-bit integer) and ``time`` (outside 1970 to 2099). Extra fields are ignored. The click time
    is returned as ``ms`` and ``event_time``, and in time zone ``zone`` as ``local_second`` and
    ``click_date``. If ``strict`` is set, a malformed record fails the job.
    """
    fields, line = col("_fields"), col("_line")
    typed_fields = struct(
        parse_long(get(fields, 0)).alias("ms"),
        get(fields, 1).alias("area"),
        get(fields, 2).alias("city"),
        parse_long(get(fields, 3)).alias("uid"),
        parse_long(get(fields, 4)).alias("ads_id"),
    )
    status = (
        when(get(fields, 4).isNull(), "short")
        .when(
            line["ms"].isNull() | line["uid"].isNull() | line["ads_id"].isNull(),
            "number",
        )
        .when(~line["ms"].between(0, END_OF_VALID_MS - 1), "time")
        .otherwise(STATUS_OK)
    )
    parsed = with_pushdown_barrier(records, "_fields", split("value", " ", 6))
    parsed = with_pushdown_barrier(parsed, "_line", typed_fields)
    parsed = parsed.withColumn("status", _raise_unless_ok(status) if strict else status)
    click_cols = {name: line[name] for name in ("ms", "area", "city", "uid", "ads_id")}
    click_cols["event_time"] = timestamp_millis(line["ms"])
    click_cols["local_second"] = to_local_second(zone, ms_to_epoch_second(line["ms"]))
    click_cols["click_date"] = epoch_to_date(click_cols["local_second"])
    is_valid = is_click()
    return parsed.select(
        *records.columns,
        "status",
        *(when(is_valid, value).alias(name) for name, value in click_cols.items()),
    )


def _raise_unless_ok(status: Column) -> Column:
    message = format_string(
        "unreadable ad log line (%s) in partition %s at offset %s",
        status,
        "log_partition",
        "log_offset",
    )
    return when(status == STATUS_OK, STATUS_OK).otherwise(raise_error(message))


def is_click() -> Column:
    """Return a predicate matching parsed records that are valid clicks."""
    return col("status") == STATUS_OK


def parse_clicks(records: DataFrame, zone: str = UTC) -> DataFrame:
    """Parse the records and keep only valid clicks."""
    return parse_records(records, zone=zone).where(is_click()).drop("value", "status")


def read_clicks(spark: SparkSession, source: str) -> DataFrame:
    """Read the valid clicks from the ad log in ``source``."""
    return parse_clicks(read_table(spark, source, AD_LOG))


def from_kafka_messages(messages: DataFrame) -> DataFrame:
    """Convert Kafka messages to log records. The topic should use ``LogAppendTime`` timestamps."""
    return messages.select(
        col("offset").alias("log_offset"),
        col("partition").cast("long").alias("log_partition"),
        col("timestamp").alias("arrived_at"),
        col("value").cast("string").alias("value"),
    )


def stream_kafka(
    spark: SparkSession, servers: str, topic: str = AD_LOG, **options
) -> DataFrame:
    """Subscribe to a topic, starting from the latest offsets unless the job has a checkpoint.

    Requires Spark's Kafka connector on the classpath. ``options`` are passed to the connector.
    """
    defaults = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "latest",
    }
    reader = spark.readStream.format("kafka").options(**(defaults | options))
    return from_kafka_messages(reader.load())


def with_clock_ticks(records: DataFrame, clock: DataFrame | None = None) -> DataFrame:
    """Add heartbeat ticks to the log so the one-hour sliding window advances while it is idle.

    ``clock`` is a stream with a ``timestamp`` column and defaults to wall-clock time. A job cannot
    add or remove the clock between runs that share a directory, because its checkpoint records the
    number of sources.
    """
    if clock is None:
        clock = (
            records.sparkSession.readStream.format("rate")
            .option("numPartitions", 1)
            .load()
        )
    return union_all([records, clock.select(col("timestamp").alias("arrived_at"))])


def is_tick() -> Column:
    """Return a predicate matching the heartbeat rows added by :func:`with_clock_ticks`."""
    return col("log_offset").isNull() & col("arrived_at").isNotNull()
