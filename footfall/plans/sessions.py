"""Session summaries, length distributions, sampling and inactivity-based sessionization."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    shiftright,
    struct,
    timestamp_seconds,
    when,
    xxhash64,
)

from footfall.functions.actions import kind, count_by_kind, has_order
from footfall.functions.numbers import ceil_div, floor_div
from footfall.functions.times import HOUR, MINUTE
from footfall.operators.ordered import with_run_start
from footfall.operators.ranking import with_row_number
from footfall.sources.actions import filter_session_actions, filter_timed_actions
from footfall.sources.schemas import ACTIONS
from footfall.sources.tables import read_table
from footfall.workspace import materialize


def summarise_sessions(actions: DataFrame) -> DataFrame:
    """Aggregate actions to one row per session, using the smallest user id if there are several."""
    sort_key = struct("second", "page_id")
    return (
        filter_session_actions(actions)
        .groupBy("session_id")
        .agg(
            F.min("user_id").alias("user_id"),
            timestamp_seconds(F.min("second")).alias("start_time"),
            timestamp_seconds(F.max("second")).alias("end_time"),
            (F.max("second") - F.min("second")).alias("duration_seconds"),
            F.min(sort_key)["page_id"].alias("entry_page"),
            F.max(sort_key)["page_id"].alias("exit_page"),
            count("*").alias("action_count"),
            *count_by_kind(kind(), "search", "click", "order", "pay"),
        )
    )


def session_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return each session's time span, entry and exit pages, and action counts by kind."""
    return summarise_sessions(read_table(spark, source, ACTIONS))


def _floor_power_of_two(length: Column) -> Column:
    highest_bit = F.length(F.bin(length)) - 1
    power = call_function("shiftleft", lit(1).cast("long"), highest_bit)
    return when(length > 0, power).otherwise(0)


def compute_length_distribution(actions: DataFrame) -> DataFrame:
    """Count sessions per power-of-two length bucket, for both ``seconds`` and ``steps``."""
    sessions = (
        filter_session_actions(actions)
        .groupBy("session_id")
        .agg(
            (F.max("second") - F.min("second")).alias("seconds"),
            count("*").alias("steps"),
            bool_or(has_order()).alias("ordered"),
        )
    )
    buckets = (
        sessions.unpivot("ordered", ["seconds", "steps"], "metric", "length")
        .groupBy("metric", _floor_power_of_two(col("length")).alias("bucket_start"))
        .agg(
            count("*").alias("session_count"),
            count_if("ordered").alias("ordering_sessions"),
        )
    )
    share = col("session_count") / F.sum("session_count").over(
        Window.partitionBy("metric")
    )
    return buckets.select(
        "metric",
        "bucket_start",
        "session_count",
        share.alias("share"),
        "ordering_sessions",
    )


def session_length_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Return session duration and step histograms, including counts of sessions with an order."""
    return compute_length_distribution(read_table(spark, source, ACTIONS))


def sample_sessions(actions: DataFrame, one_in: int = 100, seed: int = 0) -> DataFrame:
    """Sample one in ``one_in`` sessions, stratified by start hour and rounded up per hour.

    Sessions are ranked by a seeded hash of their id and the lowest hashes are selected, so the
    sample does not depend on the order or partitioning of the input.
    """
    start_hour = timestamp_seconds(floor_div(F.min("second"), HOUR) * HOUR)
    sessions = (
        filter_session_actions(actions)
        .groupBy("session_id")
        .agg(start_hour.alias("start_hour"))
    )
    hashed_sessions = sessions.withColumn("ticket", xxhash64(lit(seed), "session_id"))
    hash_prefix = shiftright("ticket", 56)
    return (
        with_row_number(
            hashed_sessions, ["start_hour"], hash_prefix, ["ticket", "session_id"]
        )
        .where(col("number") <= ceil_div("group_size", one_in))
        .select(
            "start_hour",
            col("number").cast("int").alias("pick"),
            col("group_size").alias("hour_sessions"),
            "session_id",
        )
    )


def session_sample_by_hour(
    spark: SparkSession, source: str, seed: int = 0
) -> DataFrame:
    """Return a deterministic one-percent sample of sessions, stratified by start hour."""
    return sample_sessions(read_table(spark, source, ACTIONS), seed=seed)


def sessionize_visits(actions: DataFrame, max_gap: int = 30 * MINUTE) -> DataFrame:
    """Return one row per visit, splitting each user's actions at gaps over ``max_gap`` seconds."""
    session_slots = materialize(
        filter_timed_actions(actions)
        .groupBy("user_id", floor_div("second", max_gap).alias("slot"), "session_id")
        .agg(
            F.min("second").alias("first"),
            F.max("second").alias("last"),
            count("*").alias("n"),
        )
    )
    user_slots = session_slots.groupBy("user_id", "slot").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    slot_to_visit = with_run_start(user_slots, ["user_id"], "first", "last", max_gap)
    return (
        session_slots.join(slot_to_visit.drop("first", "last"), ["user_id", "slot"])
        .groupBy("user_id", timestamp_seconds("run_start").alias("start_time"))
        .agg(
            timestamp_seconds(F.max("last")).alias("end_time"),
            F.sum("n").alias("action_count"),
            count_distinct("session_id").alias("session_count"),
        )
    )


def visits_by_inactivity(spark: SparkSession, source: str) -> DataFrame:
    """Return each user's visits using a 30-minute inactivity timeout, regardless of session ids."""
    return sessionize_visits(read_table(spark, source, ACTIONS))
