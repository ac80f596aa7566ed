"""Next-page prediction from a visitor's last two pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from footfall.functions.numbers import sum_if
from footfall.models import DEFAULT_CUTOFF
from footfall.plans.steps import START_PAGE, build_page_steps
from footfall.sources.schemas import ACTIONS
from footfall.sources.tables import read_table
from footfall.workspace import materialize

# Weight, in pseudo-counts, of the single-page prior relative to a two-page context's counts.
BACK_OFF_WEIGHT = 100

_CONTEXT_COLUMNS = ["previous_page", "page_id"]


def count_transitions(actions: DataFrame, cutoff: int) -> DataFrame:
    """Count page transitions (``cases``) by context, ``outcome`` and train/test split.

    ``trains`` is true if the outcome occurred before the cutoff. A step with duplicates yields
    separate transitions for its first, middle and last copies.
    """

    def transition(previous: Column, successor: Column, count: Column) -> Column:
        return struct(
            previous.alias("previous_page"),
            successor["page_id"].alias("outcome"),
            (successor["second"] < cutoff).alias("trains"),
            count.cast("long").alias("cases"),
        )

    page = col("page_id")
    copies = col("copies")
    current_step = struct("second", "page_id")
    previous_page = coalesce("previous.page_id", lit(START_PAGE))
    page_before_last_copy = when(copies > 1, page).otherwise(previous_page)
    transitions = array(
        transition(previous_page, current_step, copies > 1),
        transition(page, current_step, copies - 2),
        transition(page_before_last_copy, col("next"), col("next").isNotNull()),
    )
    return (
        build_page_steps(actions, previous=-1, next=1)
        .select("page_id", inline(transitions))
        .where(col("cases") > 0)
        .groupBy(*_CONTEXT_COLUMNS, "outcome", "trains")
        .agg(F.sum("cases").alias("cases"))
    )


def _most_likely_outcome(score: Column) -> Column:
    """Aggregate to the highest-scoring outcome, as a struct that sorts by score."""
    tie_breaker = bitwise_not("outcome").alias("tie_break")
    return F.max(struct(score.alias("evidence"), tie_breaker, "outcome"))


def predict_next_pages(actions: DataFrame, cutoff: int = DEFAULT_CUTOFF) -> DataFrame:
    """Predict the next page for each context seen at or after ``cutoff``.

    Returns each context's transition count, predicted page and number of correct predictions. Uses
    a second-order Markov model that backs off to first-order counts, then to site-wide counts.
    """
    counts = materialize(count_transitions(actions, cutoff))
    training = counts.where("trains")
    page_sum = F.sum("cases").over(Window.partitionBy("page_id"))
    priors = (
        training.groupBy("page_id", "outcome")
        .agg(F.sum("cases").alias("cases"))
        .select(
            "page_id",
            "outcome",
            (BACK_OFF_WEIGHT * col("cases") / page_sum).alias("prior"),
        )
    )
    by_page = priors.groupBy("page_id").agg(
        _most_likely_outcome(col("prior")).alias("by_page")
    )
    by_context = (
        training.join(priors, ["page_id", "outcome"])
        .groupBy(*_CONTEXT_COLUMNS)
        .agg(_most_likely_outcome(col("prior") + col("cases")).alias("by_context"))
    )
    outcome_counts = training.groupBy("outcome").agg(F.sum("cases").alias("cases"))
    by_site = outcome_counts.agg(_most_likely_outcome(col("cases"))["outcome"]).scalar()
    predicted = coalesce(
        greatest("by_context", "by_page")["outcome"], by_site, "page_id"
    )
    return (
        counts.where(~col("trains"))
        .join(by_context, _CONTEXT_COLUMNS, "left")
        .join(by_page, "page_id", "left")
        .withColumn("predicted", predicted)
        .groupBy(*_CONTEXT_COLUMNS)
        .agg(
            F.sum("cases").alias("case_count"),
            F.min("predicted").alias("predicted_page"),
            sum_if(col("outcome") == col("predicted"), "cases").alias("hit_count"),
        )
    )


def next_page_model(spark: SparkSession, source: str) -> DataFrame:
    """Predict the next page for each two-page context and evaluate it on later traffic."""
    return predict_next_pages(read_table(spark, source, ACTIONS))
