"""Ordered session steps, shared by the navigation analyses.

A *step* represents all actions in a session with the same sort key, and counts them in ``copies``.
Deduplicating first keeps large numbers of duplicate rows out of the window functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    nullif,
    rank,
    row_number,
    struct,
    when,
)

from footfall.functions.actions import is_product_click
from footfall.functions.numbers import floor_div
from footfall.functions.times import HOUR
from footfall.operators.frames import ROWS_PER_TASK, bounded_shuffle_partitions
from footfall.operators.ordered import with_lag_lead
from footfall.sources.actions import filter_session_actions

# Sentinel source page for a session's first page transition.
START_PAGE = 0

# A session with at most this many actions is small enough to sort within a single task.
SHORT_SESSION_ROWS = ROWS_PER_TASK // 16
MAX_LISTED_SESSIONS = 10_000


def find_short_sessions(actions: DataFrame) -> tuple[Column, int]:
    """Return a predicate for actions in sessions known to be short, and the matching row count.

    Long session ids are collected in a single pass. If there are too many to collect, no session
    is treated as short.
    """
    session_id = col("session_id")
    sizes = actions.where(session_id.isNotNull()).groupBy(session_id).count()
    long_session_id = when(col("count") > SHORT_SESSION_ROWS, session_id)
    row_counts = dict(
        sizes.groupBy(long_session_id).sum("count").take(MAX_LISTED_SESSIONS + 1)
    )
    if len(row_counts) > MAX_LISTED_SESSIONS:
        return lit(False), 0
    short_row_count = row_counts.pop(None, 0)
    return ~session_id.isin(list(row_counts)), short_row_count


def aggregate_steps(
    session_actions: DataFrame,
    tie_breakers: Sequence[str] = ("page_id",),
    short: bool = False,
) -> DataFrame:
    """Aggregate actions to one row per session, ``second`` and tie-breaker values.

    If all sessions are ``short``, this shares its sort with :func:`with_adjacent_steps`.
    """
    keys = "session_id", "second", *tie_breakers
    if not short:
        return session_actions.groupBy(*keys).agg(count("*").alias("copies"))
    session_window = Window.partitionBy("session_id").orderBy("second", *tie_breakers)
    copies = count("*").over(
        session_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    is_first = row_number().over(session_window) == rank().over(session_window)
    counted = session_actions.select(
        *keys, copies.alias("copies"), is_first.alias("_is_first")
    )
    return counted.where("_is_first").drop("_is_first")


def with_adjacent_steps(
    steps: DataFrame,
    tie_breakers: Sequence[str] = ("page_id",),
    short: bool = False,
    **offsets: int,
) -> DataFrame:
    """Add lag/lead steps within each session at the given offsets, such as ``previous=-1``.

    Sessions are sorted in hourly buckets, unless all are ``short``.
    """
    hour = None if short else floor_div("second", HOUR)
    return with_lag_lead(
        steps, ["session_id"], ["second", *tie_breakers], hour, offsets
    )


def build_page_steps(
    actions: DataFrame, width: int | None = None, **offsets: int
) -> DataFrame:
    """Build session steps and add their adjacent steps, ordering by time and page.

    If all sessions are short, pass ``width`` to repartition by session into that many partitions.
    Downstream per-session operations can then reuse that shuffle.
    """
    df = filter_session_actions(actions)
    short = width is not None
    if short:
        df = df.repartition(width, "session_id")
    return with_adjacent_steps(aggregate_steps(df, short=short), short=short, **offsets)


def steps_to_jumps(steps: DataFrame) -> DataFrame:
    """Convert steps to page transitions, counted in ``jumps``.

    Each step has one transition from the ``previous`` step and ``copies - 1`` self-transitions.
    """
    incoming = struct(
        coalesce("previous.page_id", lit(START_PAGE)).alias("from_page"),
        lit(1).cast("long").alias("jumps"),
    )
    reloads = struct(
        col("page_id").alias("from_page"), (col("copies") - 1).alias("jumps")
    )
    return (
        steps.select("*", inline(array(incoming, reloads)))
        .where(col("jumps") > 0)
        .withColumnRenamed("page_id", "to_page")
        .drop("previous", "copies")
    )


def build_product_steps(actions: DataFrame) -> DataFrame:
    """Pair each clicked product (``target``) with the previous one in its session (``source``).

    The source is null for a session's first product and for consecutive clicks on one product.
    Deduplication and ordering share a single shuffle by session and hour.
    """
    clicks = actions.where(is_product_click())
    num_partitions = bounded_shuffle_partitions(actions.sparkSession, clicks.count())
    clicks = filter_session_actions(clicks).withColumn(
        "hour", floor_div("second", HOUR)
    )
    order_by = ["second", "click_product_id"]
    steps = clicks.select("session_id", "hour", *order_by).repartition(
        num_partitions, "session_id", "hour"
    )
    hour, offsets = col("hour"), {"previous": -1}
    return with_lag_lead(
        steps.distinct(), ["session_id"], order_by, hour, offsets
    ).select(
        "session_id",
        nullif("previous.click_product_id", "click_product_id").alias("source"),
        col("click_product_id").alias("target"),
    )


def product_moves(actions: DataFrame) -> DataFrame:
    """Return one row per transition between two different products within a session."""
    return build_product_steps(actions).where(col("source").isNotNull())
