"""Predicting, when a session begins, whether it will place an order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, log, struct, when

from footfall.functions.actions import has_order
from footfall.models import DEFAULT_CUTOFF
from footfall.models.classifier import fit_and_score
from footfall.operators.joins import join_dimension
from footfall.sources.actions import filter_session_actions, user_profiles
from footfall.sources.schemas import ACTIONS, USERS
from footfall.sources.tables import read_tables
from footfall.workspace import materialize

_FIRST_ACTION_FEATURES = ("page_id", "click_category_id", "searched")
_USER_FEATURES = ("age_band", "gender", "professional")


def _get_first_actions(actions: DataFrame, cutoff: int) -> DataFrame:
    """Return each session's first action and label, truncating ``past`` sessions at the cutoff."""
    is_past = F.min("second") < cutoff
    ordered_before_cutoff = bool_or(has_order() & (col("second") < cutoff))
    return (
        filter_session_actions(actions)
        .withColumn("searched", col("search_keyword").isNotNull())
        .groupBy("session_id")
        .agg(
            F.min(struct("second", *_FIRST_ACTION_FEATURES, "user_id")).alias(
                "opening"
            ),
            is_past.alias("past"),
            when(is_past, ordered_before_cutoff)
            .otherwise(bool_or(has_order()))
            .alias("ordered"),
        )
        .select("session_id", "opening.*", "past", "ordered")
    )


def _with_user_history(sessions: DataFrame) -> DataFrame:
    """Add features from the user's past sessions, excluding each session's own label."""
    outcomes = {
        "with_order": col("past") & col("ordered"),
        "without_order": col("past") & ~col("ordered"),
    }
    history = sessions.groupBy("user_id").agg(
        *(count_if(condition).alias(name) for name, condition in outcomes.items())
    )
    positives, negatives = (
        col(name) - condition.cast("int") for name, condition in outcomes.items()
    )
    return join_dimension(sessions, history, "user_id").withColumns(
        {
            "order_odds": log((positives + 2) / (negatives + 4)),
            "novelty": 1 / (1 + positives + negatives),
        }
    )


def score_sessions(
    actions: DataFrame, users: DataFrame, cutoff: int = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the order probability and label of each session starting at or after ``cutoff``."""
    sessions = _with_user_history(materialize(_get_first_actions(actions, cutoff)))
    sessions = materialize(
        join_dimension(sessions, user_profiles(users), "user_id", "left")
    )
    scored = fit_and_score(
        sessions.where(~col("past")),
        training=sessions.where("past"),
        key="session_id",
        label="ordered",
        numeric=["order_odds", "novelty"],
        categorical=[*_FIRST_ACTION_FEATURES, *_USER_FEATURES],
        penalty=15.0,
    )
    return scored.select("session_id", "ordered", "score")


def session_order_model(spark: SparkSession, source: str) -> DataFrame:
    """Predict each new session's order probability from its first action and its user's history."""
    return score_sessions(*read_tables(spark, source, ACTIONS, USERS))
