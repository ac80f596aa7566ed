"""A click filter whose blacklist can also be edited externally by moderators.

The job and the moderators never write to the same table. The job records bans triggered by clicks,
moderators append to an edit log, and a user's latest event from either source takes precedence.
A restart or a replayed batch therefore can't undo an edit.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from footfall import files
from footfall.functions.numbers import sum_if
from footfall.functions.times import epoch_second
from footfall.operators.frames import empty_frame, union_all
from footfall.operators.ranking import top_k
from footfall.plans.ads import USER_AD_DAY_KEYS
from footfall.plans.fraud import BAN_THRESHOLD
from footfall.sinks.folders import publish
from footfall.sinks.keyed import KeyedTable
from footfall.sources.schemas import AD_LOG, FRAUD_REVIEWS, PRIOR_BANS
from footfall.sources.tables import read_table, stream_table
from footfall.streaming import bans
from footfall.streaming.job import StreamJob
from footfall.workspace import ScratchSpace, run_concurrently

_PRIOR_BAN_SLOT = -(2**62)
_EDIT_SCHEMA = "member string, slot long, edited_at long, banned boolean"


def _blacklist_member(uid_col: str = "uid") -> Column:
    return col(uid_col).cast("string").alias("member")


def _latest_event() -> Column:
    """Aggregate to the latest ban or unban event. Within a slot, edits sort last, by edit time."""
    return F.max(when(col("banned").isNotNull(), struct("slot", "edited_at", "banned")))


def _to_ban_events(ban_slots: DataFrame) -> DataFrame:
    return ban_slots.select(
        "member", explode("slots").alias("slot"), lit(True).alias("banned")
    )


class ModeratedFilterJob(StreamJob):
    """Counts each user's passed and dropped clicks. An unbanned user can be banned again."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        prior_bans: DataFrame | None = None,
        threshold: int = BAN_THRESHOLD,
    ):
        super().__init__(spark, folder)
        self.threshold = threshold
        self._edits_folder = f"{self.folder}/edits"
        # Keep the last two ban slots, since a batch may end before the latest takes effect.
        self.joined = KeyedTable(
            spark,
            f"{self.folder}/joined",
            "member string, slots array<long>",
            keys=["member"],
            bucket_by="member",
        )
        self.tallies = KeyedTable(
            spark,
            f"{self.folder}/tallies",
            "member string, passed_count long, dropped_count long, last_slot long",
            keys=["member"],
            merge={"passed_count": F.sum, "dropped_count": F.sum, "last_slot": F.max},
        )
        if prior_bans is not None:
            self.joined.upsert(
                -1,
                prior_bans.select(
                    _blacklist_member(), lit([_PRIOR_BAN_SLOT]).alias("slots")
                ),
            )

    def edit(self, users: DataFrame, banned: bool, at: str | None = None) -> None:
        """Ban or unban each ``user_id``. Any process may call this, whether or not the job runs.

        The edit takes effect from the UTC arrival time ``at``, or by default from the slot after
        the last one processed.
        """
        if at is None:
            slot = (
                self.tallies.read().agg(F.max("last_slot") + 1).first()[0]
                or _PRIOR_BAN_SLOT
            )
        else:
            slot = -(-epoch_second(at) // bans.SLOT_SECONDS)
        event_cols = lit(slot).cast("long"), lit(time.time_ns()), lit(banned)
        edits = users.select(_blacklist_member("user_id"), *event_cols).toDF(
            *StructType.fromDDL(_EDIT_SCHEMA).names
        )
        publish(edits, f"{self._edits_folder}/{uuid.uuid4().hex}")

    def members(self) -> DataFrame:
        """Return the current blacklist, reflecting all processed clicks and all edits."""
        events = union_all([_to_ban_events(self.joined.read()), self._edits()])
        latest = events.groupBy("member").agg(_latest_event()["banned"].alias("banned"))
        return latest.where("banned")

    def transform(self, records: DataFrame) -> DataFrame:
        required_cols = "arrived_at", "status", *USER_AD_DAY_KEYS, "click_count"
        return bans.records_with_totals(records).select(*required_cols)

    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        clicks = bans.extract_clicks(batch)
        totals = bans.extract_totals(batch)
        with ScratchSpace() as scratch:
            users = scratch.cached(clicks.select(_blacklist_member()).distinct())
            exceeded = scratch.cached(totals.where(col("click_count") > self.threshold))
            # Materialize so the planner sees how small this is and can avoid shuffling the clicks.
            exceeded.count()
            new_bans = bans.find_slots_above_threshold(self.threshold, exceeded, clicks)
            new_bans = new_bans.select(
                _blacklist_member(), array(col("slot") + 1).alias("slots")
            )
            stored_bans = self.joined.matching(users, before=batch_id)
            ban_events = scratch.cached(
                _to_ban_events(new_bans.union(stored_bans)).distinct()
            )
            # Populate the cache first, since both concurrent writes read from it.
            ban_events.count()
            counts = self._tally(clicks, users, ban_events)
            last_two = top_k(ban_events, ["member"], [desc("slot")], 2)
            ban_slots = last_two.groupBy("member").agg(
                collect_list("slot").alias("slots")
            )
            run_concurrently(
                self.spark,
                lambda: self.tallies.upsert(batch_id, counts),
                lambda: self.joined.upsert(batch_id, ban_slots),
            )

    def result(self) -> DataFrame:
        users = self.tallies.read().join(self.members(), "member", "left").fillna(False)
        uid = col("member").cast("long").alias("uid")
        return users.select(uid, "passed_count", "dropped_count", "banned")

    def _tally(
        self, clicks: DataFrame, users: DataFrame, ban_events: DataFrame
    ) -> DataFrame:
        slot_counts = clicks.groupBy(
            _blacklist_member(), bans.arrival_slot().alias("slot")
        ).count()
        ban_state = _latest_event().over(Window.partitionBy("member").orderBy("slot"))
        return (
            union_all(
                [
                    slot_counts,
                    ban_events,
                    self._edits().join(users, "member", "left_semi"),
                ]
            )
            .withColumn("dropped", coalesce(ban_state["banned"], lit(False)))
            .where(col("count").isNotNull())
            .groupBy("member")
            .agg(
                sum_if(~col("dropped"), "count").alias("passed_count"),
                sum_if(col("dropped"), "count").alias("dropped_count"),
                F.max("slot").alias("last_slot"),
            )
        )

    def _edits(self) -> DataFrame:
        if not files.exists(self.spark, self._edits_folder):
            return empty_frame(self.spark, StructType.fromDDL(_EDIT_SCHEMA))
        return self.spark.read.schema(_EDIT_SCHEMA).parquet(
            self._edits_folder, recursiveFileLookup=True
        )


def stream_moderated_bans(
    spark: SparkSession,
    source: str,
    folder: str | None = None,
    ban_at: str = "2018-12-28",
    release_at: str = "2019-01-02",
) -> DataFrame:
    """Count each user's passed and dropped clicks, applying bans and unbans from fraud reviews."""
    job = ModeratedFilterJob(spark, folder, read_table(spark, source, PRIOR_BANS))
    reviews = read_table(spark, source, FRAUD_REVIEWS)
    job.edit(reviews.where("is_fraud"), banned=True, at=ban_at)
    job.edit(reviews.where("NOT is_fraud"), banned=False, at=release_at)
    return job.catch_up(stream_table(spark, source, AD_LOG))
