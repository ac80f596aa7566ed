"""Incremental category and conversion reports over actions that may arrive out of order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from footfall.functions.numbers import floor_div
from footfall.functions.times import HOUR, epoch_to_date
from footfall.operators.frames import union_all
from footfall.plans.categories import (
    DAILY_COUNT_COLUMNS,
    count_categories_by_day,
    hottest_categories_by,
)
from footfall.plans.conversion import conversion_rates, count_jumps
from footfall.plans.steps import aggregate_steps, steps_to_jumps, with_adjacent_steps
from footfall.sinks.keyed import KeyedTable
from footfall.sources.actions import filter_session_actions
from footfall.sources.conditions import STANDARD_CONDITIONS, Conditions
from footfall.sources.schemas import ACTIONS
from footfall.sources.tables import stream_table
from footfall.streaming.job import StreamJob
from footfall.workspace import run_concurrently

_STEP_KEYS = ("session_id", "second", "page_id")


class TopCategoriesJob(StreamJob):
    """Maintains daily category counts and the top ten categories per day."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        day = col("action_date")
        self.counts = KeyedTable(
            spark,
            f"{self.folder}/counts",
            DAILY_COUNT_COLUMNS,
            ["action_date", "cid"],
            day,
        )
        self.ranking = KeyedTable(
            spark,
            f"{self.folder}/ranking",
            "action_date date, place int, cid string,"
            " click_count long, order_count long, pay_count long",
            keys=["action_date", "place"],
            day=day,
        )

    def transform(self, actions: DataFrame) -> DataFrame:
        return count_categories_by_day(actions)

    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.counts.upsert(batch_id, batch)
        affected_days = self.counts.matching(batch.select("action_date"))
        self.ranking.upsert(
            batch_id, hottest_categories_by(affected_days, "action_date")
        )

    def result(self) -> DataFrame:
        return self.ranking.read()


def stream_top_categories(
    spark: SparkSession, source: str, folder: str | None = None
) -> DataFrame:
    """Return the top ten categories per day."""
    return TopCategoriesJob(spark, folder).catch_up(
        stream_table(spark, source, ACTIONS)
    )


def _signed_daily_jumps(steps: DataFrame, sign: int) -> DataFrame:
    return steps_to_jumps(with_adjacent_steps(steps, previous=-1)).select(
        epoch_to_date("second").alias("action_date"),
        "from_page",
        "to_page",
        (sign * col("jumps")).alias("jumps"),
    )


class ConversionJob(StreamJob):
    """Maintains daily page-flow conversion rates, retracting transitions split by a late action.

    Each batch applies a delta: the transition counts with its steps minus the counts without them.
    Both are computed over the affected session hours plus the first and last step of those
    sessions' other hours, so a long-running session is never rescanned in full.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        page_flow: Sequence[int] = STANDARD_CONDITIONS.page_flow,
    ):
        super().__init__(spark, folder)
        self.flow_jumps = Conditions(page_flow=tuple(page_flow)).flow_jumps()
        day_from_hour = epoch_to_date(col("hour") * HOUR)
        day = col("action_date")
        self.steps = KeyedTable(
            spark,
            f"{self.folder}/steps",
            "session_id string, hour long, second long, page_id long, copies long",
            keys=[*_STEP_KEYS, "hour"],
            day=day_from_hour,
            merge={"copies": F.sum},
            bucket_by="session_id",
        )
        step_type = "struct<second: long, page_id: long>"
        self.borders = KeyedTable(
            spark,
            f"{self.folder}/borders",
            f"session_id string, hour long, first {step_type}, last {step_type}",
            keys=["session_id", "hour"],
            merge={"first": F.min, "last": F.max},
            bucket_by="session_id",
        )
        self.jumps = KeyedTable(
            spark,
            f"{self.folder}/jumps",
            "action_date date, from_page long, to_page long, jumps long",
            keys=["action_date", "from_page", "to_page"],
            day=day,
            merge={"jumps": F.sum},
        )
        self.rates = KeyedTable(
            spark,
            f"{self.folder}/rates",
            "action_date date, page_jump string, jumps long, views long, ratio double",
            keys=["action_date", "page_jump"],
            day=day,
        )

    def transform(self, actions: DataFrame) -> DataFrame:
        return filter_session_actions(actions).select(*_STEP_KEYS)

    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        steps = aggregate_steps(batch).withColumn("hour", floor_div("second", HOUR))
        self.steps.upsert(batch_id, steps)
        new_steps = self.steps.changes(batch_id)
        sort_key = struct("second", "page_id")
        boundaries = new_steps.groupBy(*self.borders.keys).agg(
            F.min(sort_key).alias("first"), F.max(sort_key).alias("last")
        )
        before = self._surroundings(new_steps, batch_id)
        after = (
            union_all([before, new_steps])
            .groupBy(*_STEP_KEYS)
            .agg(F.sum("copies").alias("copies"))
        )
        signed_jumps = _signed_daily_jumps(after, 1).union(
            _signed_daily_jumps(before, -1)
        )
        delta = count_jumps(signed_jumps, ["action_date"])
        run_concurrently(
            self.spark,
            lambda: self.borders.upsert(batch_id, boundaries),
            lambda: self.jumps.upsert(batch_id, delta.where(col("jumps") != 0)),
        )
        affected_days = self.jumps.matching(
            self.jumps.changes(batch_id).select("action_date")
        )
        rates = conversion_rates(affected_days, ["action_date"])
        self.rates.upsert(batch_id, rates.where(col("page_jump").isin(self.flow_jumps)))

    def result(self) -> DataFrame:
        return self.rates.read().where(col("jumps") > 0)

    def _surroundings(self, new_steps: DataFrame, batch_id: int) -> DataFrame:
        """Return the previously stored steps that may be adjacent to ``new_steps``."""
        hour_steps = self.steps.matching(
            new_steps.select("session_id", "hour"), before=batch_id
        )
        boundaries = self.borders.matching(
            new_steps.select("session_id"), before=batch_id
        )
        boundary_steps = boundaries.select(
            "session_id", inline(array("first", "last")), lit(1).alias("copies")
        )
        grouped_steps = union_all([hour_steps, boundary_steps]).groupBy(*_STEP_KEYS)
        return grouped_steps.agg(F.max("copies").alias("copies"))


def stream_page_conversion(
    spark: SparkSession, source: str, folder: str | None = None
) -> DataFrame:
    """Return daily conversion rates between consecutive pages of the standard page flow."""
    return ConversionJob(spark, folder).catch_up(stream_table(spark, source, ACTIONS))
