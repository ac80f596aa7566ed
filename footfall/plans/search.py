"""Search keyword rankings and search-to-product click-through rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, desc, lit

from footfall.functions.actions import is_product_click
from footfall.functions.text import normalise_keyword
from footfall.functions.times import MINUTE, epoch_to_week_start
from footfall.operators.frames import union_all, with_pushdown_barrier
from footfall.operators.joins import as_of_join
from footfall.operators.ranking import top_k
from footfall.sources.actions import filter_session_actions, filter_timed_actions
from footfall.sources.schemas import ACTIONS
from footfall.sources.tables import read_table


def _extract_searches(actions: DataFrame) -> DataFrame:
    searches = actions.where(col("search_keyword").isNotNull())
    normalised = with_pushdown_barrier(
        searches, "keyword", normalise_keyword("search_keyword")
    )
    return normalised.where(col("keyword").isNotNull())


def rank_keywords(actions: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` keywords per week.

    Keywords are ranked by distinct users so that one very active account cannot dominate.
    """
    counts = (
        filter_timed_actions(_extract_searches(actions))
        .groupBy(epoch_to_week_start("second").alias("week_start"), "keyword")
        .agg(
            count_distinct("user_id").alias("user_count"),
            count("*").alias("search_count"),
        )
    )
    order_by = [desc("user_count"), desc("search_count"), "keyword"]
    top_keywords = top_k(counts, ["week_start"], order_by, k)
    return top_keywords.select(
        "week_start", "place", "keyword", "user_count", "search_count"
    )


def top_search_keywords(spark: SparkSession, source: str) -> DataFrame:
    """Return the top ten search keywords per week."""
    return rank_keywords(read_table(spark, source, ACTIONS))


def measure_click_through(
    actions: DataFrame, attribution_window: int = 30 * MINUTE
) -> DataFrame:
    """Compute search counts, attributed product clicks and click-through rate per keyword.

    A click is attributed to the latest earlier search in the same session, provided that it
    follows within ``attribution_window`` seconds.
    """
    searches = filter_session_actions(_extract_searches(actions)).select(
        "session_id", "second", "keyword"
    )
    clicks = (
        filter_session_actions(actions.where(is_product_click()))
        .groupBy("session_id", "second")
        .agg(count("*").alias("clicks"))
    )
    attributed_clicks = (
        as_of_join(
            clicks,
            searches,
            ["session_id"],
            "second",
            attribution_window,
            same_time=False,
        )
        .where(col("match").isNotNull())
        .select("session_id", "match.*", "clicks")
    )
    return (
        union_all([searches.withColumn("clicks", lit(0)), attributed_clicks])
        .groupBy(*searches.columns)
        .agg(F.sum("clicks").alias("clicks"))
        .groupBy("keyword")
        .agg(
            count("*").alias("search_count"),
            count_if(col("clicks") > 0).alias("clicked_searches"),
            F.sum("clicks").alias("click_count"),
        )
        .withColumn("click_rate", col("clicked_searches") / col("search_count"))
    )


def search_click_through(spark: SparkSession, source: str) -> DataFrame:
    """Return the product click-through rate for each search keyword."""
    return measure_click_through(read_table(spark, source, ACTIONS))
