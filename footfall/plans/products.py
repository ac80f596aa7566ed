"""Product analysis: conversion funnels, weekly trends and next-viewed products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    date_sub,
    desc,
    explode,
    lag,
    posexplode,
    try_divide,
    when,
)

from footfall.functions.actions import is_product_click
from footfall.functions.text import parse_id_list
from footfall.functions.times import epoch_to_week_start
from footfall.operators.ranking import top_k
from footfall.plans.steps import product_moves
from footfall.sources.actions import filter_timed_actions
from footfall.sources.schemas import ACTIONS, PRODUCTS
from footfall.sources.tables import read_table, read_tables


def count_product_stages(actions: DataFrame, products: DataFrame) -> DataFrame:
    """Count clicks, orders and payments per product id (as a string), with conversion rates."""
    stages = {
        "click_count": when(
            is_product_click(), array(col("click_product_id").cast("string"))
        ),
        "order_count": parse_id_list("order_product_ids"),
        "pay_count": parse_id_list("pay_product_ids"),
    }
    counts = (
        actions.select(posexplode(array(*stages.values())).alias("stage", "ids"))
        .select("stage", explode("ids").alias("product"))
        .groupBy("product")
        .agg(
            *(count_if(col("stage") == i).alias(name) for i, name in enumerate(stages))
        )
    )
    product_names = products.groupBy(
        col("product_id").cast("string").alias("product")
    ).agg(F.min("product_name").alias("product_name"))
    return counts.join(product_names, "product", "left").select(
        "product",
        "product_name",
        *stages,
        try_divide("order_count", "click_count").alias("order_rate"),
        try_divide("pay_count", "order_count").alias("pay_rate"),
    )


def product_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Return clicks, orders, payments and conversion rates for every product."""
    return count_product_stages(*read_tables(spark, source, ACTIONS, PRODUCTS))


def rank_next_products(actions: DataFrame, k: int = 5) -> DataFrame:
    """Return each product's top ``k`` next-clicked products by session count, with their shares."""
    counts = (
        product_moves(actions)
        .groupBy(
            col("source").alias("product_id"), col("target").alias("next_product_id")
        )
        .agg(count_distinct("session_id").alias("session_count"))
    )
    totals = counts.groupBy("product_id").agg(F.sum("session_count").alias("total"))
    top_products = top_k(
        counts, ["product_id"], [desc("session_count"), "next_product_id"], k
    )
    share = col("session_count") / col("total")
    return top_products.join(totals, "product_id").select(
        "product_id", "place", "next_product_id", "session_count", share.alias("share")
    )


def products_viewed_next(spark: SparkSession, source: str) -> DataFrame:
    """For every product, return the five products that visitors most often click next."""
    return rank_next_products(read_table(spark, source, ACTIONS))


def rank_trends(actions: DataFrame, k: int = 10) -> DataFrame:
    """Return each week's top ``k`` products by week-over-week gain in distinct users."""
    product_window = Window.partitionBy("product_id").orderBy("week_start")
    is_consecutive_week = lag("week_start").over(product_window) == date_sub(
        "week_start", 7
    )
    previous_count = when(
        is_consecutive_week, lag("user_count").over(product_window)
    ).otherwise(0)
    gains = (
        filter_timed_actions(actions.where(is_product_click()))
        .withColumns(
            {
                "week_start": epoch_to_week_start("second"),
                "product_id": col("click_product_id"),
            }
        )
        .groupBy("week_start", "product_id")
        .agg(count_distinct("user_id").alias("user_count"))
        .withColumn("previous_count", previous_count)
        .withColumn("gain", col("user_count") - col("previous_count"))
        .where(col("gain") > 0)
    )
    top_products = top_k(gains, ["week_start"], [desc("gain"), "product_id"], k)
    return top_products.select(
        "week_start", "place", "product_id", "user_count", "previous_count", "gain"
    )


def trending_products(spark: SparkSession, source: str) -> DataFrame:
    """Return the products with the largest week-over-week growth in distinct users."""
    return rank_trends(read_table(spark, source, ACTIONS))
