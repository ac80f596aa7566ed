"""Matching orders to their payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, timestamp_seconds

from footfall.functions.text import parse_distinct_ids
from footfall.functions.times import DAY
from footfall.operators.joins import as_of_join
from footfall.sources.actions import filter_timed_actions
from footfall.sources.schemas import ACTIONS
from footfall.sources.tables import read_table


def _extract_timed_baskets(actions: DataFrame, id_column: str) -> DataFrame:
    return (
        filter_timed_actions(actions.where(col(id_column).isNotNull()))
        .select(
            "user_id",
            array_join(parse_distinct_ids(id_column), ",").alias("basket"),
            "second",
        )
        .where(col("basket") != "")
    )


def match_payments(actions: DataFrame, tolerance: int = DAY) -> DataFrame:
    """Match each distinct order to its user's first payment within ``tolerance`` seconds.

    The log has no order ids, so the user and the set of products serve as the join key.
    """
    orders = _extract_timed_baskets(actions, "order_product_ids").distinct()
    payments = _extract_timed_baskets(actions, "pay_product_ids")
    matched = as_of_join(
        orders, payments, ["user_id", "basket"], "second", tolerance, forward=True
    )
    return matched.select(
        "user_id",
        timestamp_seconds("second").alias("order_time"),
        "basket",
        timestamp_seconds("match.second").alias("pay_time"),
        (col("match.second") - col("second")).alias("seconds_to_pay"),
    )


def order_payment_match(spark: SparkSession, source: str) -> DataFrame:
    """Return every order with its payment, to find unpaid orders and the time to pay."""
    return match_payments(read_table(spark, source, ACTIONS))
