"""Pattern mining: market basket analysis, sequential patterns and user similarity."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_min,
    array_remove,
    array_size,
    col,
    collect_list,
    collect_set,
    count,
    exists,
    explode,
    flatten,
    lit,
    sha2,
    signum,
    sort_array,
    struct,
    unhex,
    when,
)

from footfall.functions.actions import is_category_click, is_product_click
from footfall.functions.text import parse_distinct_ids
from footfall.functions.times import epoch_to_date
from footfall.operators.joins import join_dimension
from footfall.operators.pairs import find_cooccurring_pairs, find_similar_sets
from footfall.sources.actions import filter_session_actions
from footfall.sources.schemas import ACTIONS
from footfall.sources.tables import read_table
from footfall.workspace import materialize

MAX_SEQUENCE_LENGTH = 4


def _extract_baskets(actions: DataFrame, id_column: str) -> DataFrame:
    actions_with_ids = actions.where(col(id_column).rlike("[^,]"))
    return actions_with_ids.select(parse_distinct_ids(id_column).alias("items"))


def _min_support(total: int, min_count: int, min_share: Fraction) -> float:
    """Convert the stricter of ``min_count`` and ``min_share`` to an MLlib ``minSupport``.

    MLlib rounds up when converting back to a count, so subtracting 0.5 keeps that count exact.
    """
    return min(
        (max(min_count, math.ceil(total * min_share)) - 0.5) / max(total, 1), 1.0
    )


def find_product_pairs(actions: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_baskets`` orders, with their lift."""
    baskets = materialize(
        _extract_baskets(actions, "order_product_ids")
        .groupBy("items")
        .agg(count("*").alias("weight"))
    )
    keyed_baskets = baskets.withColumn(
        "group", unhex(sha2(array_join("items", ","), 224))
    )
    memberships = keyed_baskets.select(
        "group", "weight", explode("items").alias("member")
    )
    product_totals = memberships.groupBy("member").agg(F.sum("weight"))
    total_baskets = baskets.agg(F.sum("weight")).scalar()
    lift = col("shared") / col("baskets_a") * total_baskets / col("baskets_b")
    pairs = join_dimension(
        find_cooccurring_pairs(memberships, min_baskets),
        product_totals.toDF("a", "baskets_a"),
        "a",
    )
    return join_dimension(pairs, product_totals.toDF("b", "baskets_b"), "b").select(
        col("a").alias("product_a"),
        col("b").alias("product_b"),
        col("shared").alias("together"),
        "baskets_a",
        "baskets_b",
        lift.alias("lift"),
    )


def products_bought_together(spark: SparkSession, source: str) -> DataFrame:
    """Return the pairs of products that are ordered together, with their lift."""
    return find_product_pairs(read_table(spark, source, ACTIONS))


def mine_basket_rules(
    actions: DataFrame,
    min_baskets: int = 5,
    min_share: Fraction = Fraction(2, 1000),
    min_confidence: float = 0.25,
) -> DataFrame:
    """Mine single-consequent association rules from frequent itemsets of ordered categories."""
    baskets = materialize(_extract_baskets(actions, "order_category_ids"))
    total_baskets = baskets.count()
    fp_growth = FPGrowth(minSupport=_min_support(total_baskets, min_baskets, min_share))
    frequent_itemsets = materialize(
        fp_growth.fit(baskets)
        .freqItemsets.where(col("freq") >= min_baskets)
        .select(sort_array("items").alias("items"), col("freq").alias("basket_count"))
    )
    itemset_counts = frequent_itemsets.select(array_join("items", ","), "basket_count")
    confidence = col("basket_count") / col("antecedent_count")
    return (
        frequent_itemsets.withColumn("consequent", explode("items"))
        .withColumn(
            "antecedent", array_join(array_remove("items", col("consequent")), ",")
        )
        .join(itemset_counts.toDF("antecedent", "antecedent_count"), "antecedent")
        .join(itemset_counts.toDF("consequent", "consequent_count"), "consequent")
        .where(confidence >= min_confidence)
        .select(
            "antecedent",
            "consequent",
            "basket_count",
            confidence.alias("confidence"),
            (confidence * total_baskets / col("consequent_count")).alias("lift"),
        )
    )


def category_basket_rules(spark: SparkSession, source: str) -> DataFrame:
    """Return association rules between the categories that are ordered together."""
    return mine_basket_rules(read_table(spark, source, ACTIONS))


def build_category_sequences(actions: DataFrame) -> DataFrame:
    """Build a compacted ``sequence`` of category clicks per session, preserving short patterns.

    A pattern of up to four clicks can always start at its first category's first click and end at
    its last category's last click. These boundaries split the session into segments, within which
    only each category's first and last click matter. The sequence length is therefore bounded by
    the number of categories rather than the number of clicks.
    """
    daily_clicks = materialize(
        filter_session_actions(actions.where(is_category_click()))
        .withColumns(
            {"category": col("click_category_id"), "day": epoch_to_date("second")}
        )
        .groupBy("session_id", "category", "day")
        .agg(collect_set("second").alias("seconds"))
        .withColumns({"first": array_min("seconds"), "last": array_max("seconds")})
    )
    boundaries = (
        daily_clicks.groupBy("session_id", "category")
        .agg(explode(array(F.min("first"), F.max("last"))).alias("cut"))
        .groupBy("session_id")
        .agg(collect_set("cut").alias("cuts"))
    )
    day_has_boundary = exists(
        "cuts", lambda boundary: boundary.between(col("first"), col("last"))
    )
    candidates = when(day_has_boundary, col("seconds")).otherwise(
        array("first", "last")
    )
    segment_id = aggregate(
        "cuts", lit(0.0), lambda acc, boundary: acc + signum(col("second") - boundary)
    )
    sorted_itemsets = sort_array(collect_list(struct("second", "categories")))
    return (
        join_dimension(daily_clicks, boundaries, "session_id")
        .withColumn("second", explode(candidates))
        .groupBy("session_id", "category", segment_id)
        .agg(explode(array(F.min("second"), F.max("second"))).alias("second"))
        .groupBy("session_id", "second")
        .agg(collect_set("category").alias("categories"))
        .groupBy("session_id")
        .agg(sorted_itemsets["categories"].alias("sequence"))
    )


def mine_sequences(
    actions: DataFrame, min_sessions: int = 10, min_share: Fraction = Fraction(5, 1000)
) -> DataFrame:
    """Mine frequent sequences of two to four categories clicked at strictly increasing times."""
    sequences = materialize(build_category_sequences(actions))
    prefix_span = PrefixSpan(
        minSupport=_min_support(sequences.count(), min_sessions, min_share),
        maxPatternLength=MAX_SEQUENCE_LENGTH,
    )
    path = flatten("sequence")
    num_steps = array_size("sequence")
    return (
        prefix_span.findFrequentSequentialPatterns(sequences)
        .where(
            (num_steps > 1)
            & (array_size(path) == num_steps)
            & (col("freq") >= min_sessions)
        )
        .select(
            array_join(path.cast("array<string>"), ">").alias("category_path"),
            num_steps.alias("path_length"),
            col("freq").alias("session_count"),
        )
    )


def frequent_category_sequences(spark: SparkSession, source: str) -> DataFrame:
    """Return frequent category browsing sequences, allowing other clicks in between."""
    return mine_sequences(read_table(spark, source, ACTIONS))


def find_similar_user_pairs(
    actions: DataFrame, min_jaccard: Fraction = Fraction(1, 2), min_products: int = 5
) -> DataFrame:
    """Find all user pairs whose clicked product sets have Jaccard similarity >= ``min_jaccard``."""
    user_products = actions.where(is_product_click()).select(
        col("user_id").alias("member"), col("click_product_id").alias("group")
    )
    pairs = find_similar_sets(
        materialize(user_products.distinct()), min_jaccard, min_products
    )
    return pairs.toDF("user_a", "user_b", "shared_count", "jaccard")


def approx_similar_users(spark: SparkSession, source: str) -> DataFrame:
    """Find user pairs who click nearly the same products: lookalikes and duplicate accounts."""
    return find_similar_user_pairs(read_table(spark, source, ACTIONS))
