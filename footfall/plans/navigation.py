"""Site navigation analysis: page transitions, engagement, dwell times and paths."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from footfall.functions.numbers import sum_if
from footfall.functions.text import composite_key
from footfall.functions.times import MINUTE
from footfall.operators.frames import bounded_shuffle_partitions
from footfall.operators.ranking import histogram_quantiles, top_k
from footfall.plans.steps import (
    find_short_sessions,
    steps_to_jumps,
    with_adjacent_steps,
    build_page_steps,
)
from footfall.sources.schemas import ACTIONS
from footfall.sources.tables import read_table


def count_transitions(actions: DataFrame) -> DataFrame:
    """Count transitions and sessions per page pair, with its share of the source page's total."""
    counts = (
        steps_to_jumps(build_page_steps(actions, previous=-1))
        .groupBy("from_page", "to_page")
        .agg(
            F.sum("jumps").alias("jumps"),
            count_distinct("session_id").alias("session_count"),
        )
    )
    outgoing_total = F.sum("jumps").over(Window.partitionBy("from_page"))
    return counts.withColumn("from_share", col("jumps") / outgoing_total)


def page_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Count all page-to-page transitions, treating session starts as transitions from page 0."""
    return count_transitions(read_table(spark, source, ACTIONS))


def _steps_with_dwell(actions: DataFrame) -> DataFrame:
    """Build page steps with the ``dwell`` time of their last duplicate. Earlier ones have 0."""
    steps = build_page_steps(actions, previous=-1, next=1)
    return steps.withColumn("dwell", col("next.second") - col("second"))


def measure_engagement(actions: DataFrame, max_dwell: int = 30 * MINUTE) -> DataFrame:
    """Compute views, entries, exits, bounces and mean dwell time per page.

    Gaps longer than ``max_dwell`` are excluded from the mean.
    """
    is_first = col("previous").isNull()
    is_last = col("next").isNull()
    is_valid_dwell = col("dwell") <= max_dwell
    dwell_count = F.sum(col("copies") - 1) + count_if(is_valid_dwell)
    return (
        _steps_with_dwell(actions)
        .groupBy("page_id")
        .agg(
            F.sum("copies").alias("views"),
            count_if(is_first).alias("entries"),
            count_if(is_last).alias("exits"),
            count_if(is_first & is_last & (col("copies") == 1)).alias("bounces"),
            try_divide(sum_if(is_valid_dwell, "dwell"), dwell_count).alias(
                "mean_dwell_seconds"
            ),
        )
    )


def page_engagement(spark: SparkSession, source: str) -> DataFrame:
    """Return views, entries, exits, bounces and time on page for every page."""
    return measure_engagement(read_table(spark, source, ACTIONS))


def compute_dwell_quantiles(actions: DataFrame) -> DataFrame:
    """Compute the p50, p90 and p99 of the seconds until the next action, per page.

    Dwell times are whole seconds, so their histogram is a small, mergeable and exact summary.
    """
    weighted_dwells = array(
        struct("dwell", lit(1).cast("long").alias("weight")),
        struct(lit(0).cast("long").alias("dwell"), (col("copies") - 1).alias("weight")),
    )
    histogram = (
        _steps_with_dwell(actions)
        .select("page_id", inline(weighted_dwells))
        .where(col("dwell").isNotNull() & (col("weight") > 0))
        .groupBy("page_id", "dwell")
        .agg(F.sum("weight").alias("weight"))
    )
    percentiles = {"p50": 50, "p90": 90, "p99": 99}
    dwell_count = F.sum("weight").alias("dwell_count")
    return histogram_quantiles(
        histogram, ["page_id"], "dwell", "weight", percentiles, dwell_count
    )


def approx_dwell_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Return the median and tail percentiles of the dwell time on each page."""
    return compute_dwell_quantiles(read_table(spark, source, ACTIONS))


def _extract_paths(
    actions: DataFrame, lengths: Sequence[int], num_partitions: int | None = None
) -> DataFrame:
    """Return one row per occurrence of a page path in a session.

    ``num_partitions`` is passed through to :func:`build_page_steps`.
    """
    page_changes = (
        build_page_steps(actions, num_partitions, previous=-1)
        .where(~col("page_id").eqNullSafe(col("previous.page_id")))
        .select("session_id", "second", "page_id")
    )
    lead_offsets = {f"ahead_{offset}": offset for offset in range(1, max(lengths))}
    pages = [col("page_id"), *(col(f"{name}.page_id") for name in lead_offsets)]
    paths = (
        struct(
            lit(length).alias("path_length"),
            when(
                pages[length - 1].isNotNull(),
                composite_key(*pages[:length], separator="-"),
            ).alias("page_path"),
        )
        for length in lengths
    )
    return (
        with_adjacent_steps(
            page_changes, short=num_partitions is not None, **lead_offsets
        )
        .select("session_id", inline(array(*paths)))
        .where(col("page_path").isNotNull())
    )


def rank_paths(
    actions: DataFrame, lengths: Sequence[int] = (3, 4, 5), k: int = 20
) -> DataFrame:
    """Return the top ``k`` page paths of each length by session count, ignoring page reloads.

    A short session is shuffled once, and the task that sorts it also counts its paths. Only long
    sessions, such as a crawler's, incur the extra shuffles that distribute them across all tasks.
    """
    path_keys = "path_length", "page_path"
    is_short, short_row_count = find_short_sessions(actions)
    # A task sorts each action once as a step, and once more for each path that starts there.
    num_partitions = bounded_shuffle_partitions(
        actions.sparkSession, short_row_count * (1 + len(lengths))
    )
    is_first = (
        row_number().over(
            Window.partitionBy("session_id", *path_keys).orderBy(*path_keys)
        )
        == 1
    )
    short_session_paths = _extract_paths(
        actions.where(is_short), lengths, num_partitions
    ).withColumns({"is_first": is_first, "times": lit(1)})
    long_session_paths = (
        _extract_paths(actions.where(~is_short), lengths)
        .groupBy("session_id", *path_keys)
        .agg(lit(True).alias("is_first"), count("*").alias("times"))
    )
    counts = (
        short_session_paths.unionByName(long_session_paths)
        .groupBy(*path_keys)
        .agg(
            count_if("is_first").alias("session_count"),
            F.sum("times").alias("occurrences"),
        )
    )
    order_by = [desc("session_count"), desc("occurrences"), "page_path"]
    top_paths = top_k(counts, ["path_length"], order_by, k)
    return top_paths.select(
        "path_length", "place", "page_path", "session_count", "occurrences"
    )


def top_page_paths(spark: SparkSession, source: str) -> DataFrame:
    """Return the most frequent page paths, as candidates for target flows."""
    return rank_paths(read_table(spark, source, ACTIONS))
