"""Traffic by city and area, attributed to the action's city rather than the user's."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, get, grouping, lit

from footfall.functions.actions import (
    is_category_click,
    is_product_click,
    category_action_kind,
    count_by_kind,
)
from footfall.functions.city_split import (
    city_counts,
    format_city_breakdown,
    register_city_count,
)
from footfall.operators.frames import union_all
from footfall.operators.joins import join_dimension
from footfall.operators.ranking import top_k
from footfall.plans.categories import COUNT_COLUMNS, COUNTED_KINDS
from footfall.sources.schemas import ACTIONS, CITIES
from footfall.sources.tables import read_tables

CATEGORY_CITY_SPLIT_SQL = """
WITH per_city AS (
    SELECT click_category_id AS category_id, city_name, count(*) AS clicks
    FROM city_clicks
    GROUP BY click_category_id, city_name
)
SELECT category_id,
       sum(clicks) AS click_count,
       weighted_city_count(collect_list(struct(city_name, clicks))) AS city_remark
FROM per_city
GROUP BY category_id
"""


def count_city_product_clicks(actions: DataFrame, cities: DataFrame) -> DataFrame:
    """Count product ``clicks`` per row of the city table, aggregating before the join."""
    return (
        actions.where(is_product_click())
        .groupBy("city_id", col("click_product_id").alias("product_id"))
        .agg(count("*").alias("clicks"))
        .join(cities, "city_id")
    )


def _sum_over_cities(city_clicks: DataFrame) -> DataFrame:
    per_area = city_clicks.groupBy("area", "product_id")
    return per_area.agg(
        F.sum("clicks").alias("clickcount"), city_counts().alias("city_counts")
    )


def count_area_product_clicks(actions: DataFrame, cities: DataFrame) -> DataFrame:
    """Count clicks per area and product, with one ``city_counts`` entry per row of ``cities``."""
    return _sum_over_cities(count_city_product_clicks(actions, cities))


def rank_area_products(area_counts: DataFrame, k: int = 3) -> DataFrame:
    """Return each area's top ``k`` products by click count, including ties."""
    return top_k(area_counts, ["area"], [desc("clickcount")], k, keep_ties=True)


def enrich_top_products(
    actions: DataFrame, cities: DataFrame, products: DataFrame, k: int = 3
) -> DataFrame:
    """Return :func:`rank_area_products` with product names and a breakdown of clicks by city.

    Names are joined after ranking, so an unknown product occupies a rank and is then dropped. Only
    products with one of their area's ``k`` highest totals can qualify, so city counts are
    collected for those alone.
    """
    total = F.sum("clicks").over(Window.partitionBy("product_id", "area"))
    dense_rank = F.dense_rank().over(Window.partitionBy("area").orderBy(desc("total")))
    city_clicks = count_city_product_clicks(actions, cities).withColumn("total", total)
    candidates = city_clicks.withColumn("tier", dense_rank).where(col("tier") <= k)
    top_products = rank_area_products(_sum_over_cities(candidates), k)
    city_breakdown = format_city_breakdown("city_counts").alias("city_remark")
    return top_products.join(products, "product_id").select(
        "area", "product_id", "product_name", "clickcount", city_breakdown
    )


def register_city_sql(actions: DataFrame, cities: DataFrame) -> None:
    """Register the ``city_count`` SQL function and the ``city_clicks`` view of clicks by city."""
    register_city_count(actions.sparkSession)
    actions.where(is_category_click()).join(cities, "city_id").createOrReplaceTempView(
        "city_clicks"
    )


def city_remark_sql(spark: SparkSession, source: str) -> DataFrame:
    """Break down each category's clicks by city using the registered SQL function and view."""
    register_city_sql(*read_tables(spark, source, ACTIONS, CITIES))
    return spark.sql(CATEGORY_CITY_SPLIT_SQL)


def roll_up_regions(actions: DataFrame, cities: DataFrame) -> DataFrame:
    """Roll up actions, users, clicks, orders and payments by ``city``, ``area`` and ``total``."""
    city_areas = cities.groupBy("city_id").agg(F.min("area").alias("area"))
    city_user_counts = actions.groupBy("city_id", "user_id").agg(
        count("*").alias("action_count"),
        *count_by_kind(category_action_kind(), *COUNTED_KINDS),
    )
    # A row of zeros ensures that the rollup emits a grand total even when there are no actions.
    zero_row = actions.sparkSession.range(1, numPartitions=1).select(
        *(lit(0).alias(name) for name in ("action_count", *COUNT_COLUMNS))
    )
    grain = get(lit(["city", "area", "total"]), grouping("area") + grouping("city_id"))
    return (
        union_all(
            [join_dimension(city_user_counts, city_areas, "city_id", "left"), zero_row]
        )
        .rollup("area", "city_id")
        .agg(
            grain.alias("grain"),
            count_distinct("user_id").alias("user_count"),
            *(F.sum(name).alias(name) for name in zero_row.columns),
        )
        .where((col("action_count") > 0) | (col("grain") == "total"))
        .select(
            "grain", "area", "city_id", "action_count", "user_count", *COUNT_COLUMNS
        )
    )


def area_city_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Return traffic, visitors, clicks, orders and payments per city, per area and overall."""
    return roll_up_regions(*read_tables(spark, source, ACTIONS, CITIES))
