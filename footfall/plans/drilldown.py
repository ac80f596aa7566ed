"""Drill-down queries for tracing a metric in the standard reports or ad views to its source rows.

Each query returns an intermediate result of one of those jobs and writes no output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, struct

from footfall.functions.actions import is_category_click, is_product_click, kind
from footfall.functions.city_split import format_city_breakdown
from footfall.functions.times import format_hour_minute
from footfall.plans import ads, categories, conversion, regions
from footfall.plans.fraud import BAN_THRESHOLD
from footfall.plans.selection import filtered_actions, read_weighted_actions
from footfall.sources.ad_log import CLICK_FIELDS, parse_records, read_clicks
from footfall.sources.conditions import STANDARD_CONDITIONS, Conditions
from footfall.sources.schemas import (
    ACTIONS,
    AD_LOG,
    CITIES,
    PRIOR_BANS,
    PRODUCTS,
    USERS,
)
from footfall.sources.tables import read_table, read_tables

# Action filtering


def all_actions(spark: SparkSession, source: str) -> DataFrame:
    """Read the clickstream with its declared schema."""
    return read_table(spark, source, ACTIONS)


def actions_in_dates(spark: SparkSession, source: str) -> DataFrame:
    """Return the actions in the standard date range, without filtering by user."""
    return all_actions(spark, source).where(STANDARD_CONDITIONS.covers_date())


def users_in_ages(spark: SparkSession, source: str) -> DataFrame:
    """Return the user rows in the standard age range."""
    return read_table(spark, source, USERS).where(STANDARD_CONDITIONS.covers_age())


def known_user_actions(spark: SparkSession, source: str) -> DataFrame:
    """Return the report input with no filters set: each action once per matching user row."""
    return filtered_actions(spark, source, Conditions())


def actions_with_kind(spark: SparkSession, source: str) -> DataFrame:
    """Return all actions with their action type in ``kind``."""
    return all_actions(spark, source).withColumn("kind", kind())


# Category and session reports


def counted_mentions(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per filtered action and category it counts towards."""
    mentions = categories.category_mentions(filtered_actions(spark, source))
    return mentions.select("user_id", "session_id", "action_time", "kind", "cid")


def category_kind_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count category mentions in the filtered actions, per category and action type."""
    mentions = categories.category_mentions(read_weighted_actions(spark, source))
    return mentions.groupBy("cid", "kind").agg(F.sum("weight").alias("mentions"))


def category_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count clicks, orders and payments in the filtered actions, for every category."""
    return categories.count_categories(
        read_weighted_actions(spark, source), weight="weight"
    )


def hottest_category_clicks(spark: SparkSession, source: str) -> DataFrame:
    """Return the filtered clicks on the top ten categories."""
    top_categories = categories.hottest_categories(category_counts(spark, source))
    return categories.clicks_on(filtered_actions(spark, source), top_categories)


def category_session_clicks(spark: SparkSession, source: str) -> DataFrame:
    """Count the filtered clicks per category and session, for every category."""
    clicks = read_weighted_actions(spark, source).where(is_category_click())
    return categories.count_session_clicks(clicks)


# Area report


def product_clicks(spark: SparkSession, source: str) -> DataFrame:
    """Return the actions that are product clicks."""
    return all_actions(spark, source).where(is_product_click())


def city_product_clicks(spark: SparkSession, source: str) -> DataFrame:
    """Count each product's clicks per row of the city table."""
    return regions.count_city_product_clicks(
        *read_tables(spark, source, ACTIONS, CITIES)
    )


def _count_area_clicks(spark: SparkSession, source: str) -> DataFrame:
    return regions.count_area_product_clicks(
        *read_tables(spark, source, ACTIONS, CITIES)
    )


def area_product_clicks(spark: SparkSession, source: str) -> DataFrame:
    """Count each product's clicks per area."""
    return _count_area_clicks(spark, source).drop("city_counts")


def area_product_remarks(spark: SparkSession, source: str) -> DataFrame:
    """Return the city breakdown for every product in every area, not just the top products."""
    breakdown_df = _count_area_clicks(spark, source).withColumn(
        "city_remark", format_city_breakdown("city_counts")
    )
    return breakdown_df.drop("city_counts")


def area_product_ranks(spark: SparkSession, source: str) -> DataFrame:
    """Rank all products in each area. Only distinct click counts are sorted, not the products."""
    counts = area_product_clicks(spark, source)
    keys = ["area", "clickcount"]
    cumulative_count = F.sum("count").over(
        Window.partitionBy("area").orderBy(desc("clickcount"))
    )
    ranks = (
        counts.groupBy(*keys)
        .count()
        .withColumn("place", cumulative_count - col("count") + 1)
    )
    ranks = ranks.select(struct(*keys).alias("tier"), "place")
    return counts.withColumn("tier", struct(*keys)).join(ranks, "tier").drop("tier")


def area_leaders(spark: SparkSession, source: str) -> DataFrame:
    """Return the top three products per area, including ties and unknown products."""
    return regions.rank_area_products(area_product_clicks(spark, source))


def named_area_leaders(spark: SparkSession, source: str) -> DataFrame:
    """Join each area's top products to all matching rows in the product table."""
    return area_leaders(spark, source).join(
        read_table(spark, source, PRODUCTS), "product_id"
    )


# Conversion report


def flow_page_actions(spark: SparkSession, source: str) -> DataFrame:
    """Return the filtered actions on pages in the page flow."""
    is_flow_page = col("page_id").isin(*STANDARD_CONDITIONS.page_flow)
    return filtered_actions(spark, source).where(is_flow_page)


def page_views(spark: SparkSession, source: str) -> DataFrame:
    """Count the filtered actions per page. These are the conversion rate denominators."""
    grouped_by_page = read_weighted_actions(spark, source).groupBy("page_id")
    return grouped_by_page.agg(F.sum("weight").alias("views"))


def session_jumps(spark: SparkSession, source: str) -> DataFrame:
    """Return the filtered actions' page transitions, each from the session's previous page."""
    transitions = conversion.logged_jumps(read_weighted_actions(spark, source))
    return transitions.select(
        "session_id", "action_time", "from_page", "to_page", "jumps"
    )


def flow_jumps(spark: SparkSession, source: str) -> DataFrame:
    """Return the session transitions between consecutive pages of the page flow."""
    is_flow_transition = conversion.page_jump().isin(STANDARD_CONDITIONS.flow_jumps())
    return session_jumps(spark, source).where(is_flow_transition)


def jump_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the filtered actions' transitions per page pair."""
    return conversion.count_logged_jumps(read_weighted_actions(spark, source))


def jump_rates(spark: SparkSession, source: str) -> DataFrame:
    """Compute conversion rates by destination and by source for all page pairs, in the flow or not."""
    return conversion.conversion_rates(jump_counts(spark, source))


# Ad views, recomputed in batch from the stored log


def parsed_ad_log(spark: SparkSession, source: str) -> DataFrame:
    """Return every ad log record with its parse status and click fields."""
    parsed_df = parse_records(read_table(spark, source, AD_LOG))
    return parsed_df.select(
        "log_partition", "log_offset", "status", *CLICK_FIELDS, "click_date"
    )


def counts_over_threshold(spark: SparkSession, source: str) -> DataFrame:
    """Return the click counts per user, day and ad that exceed the ban threshold."""
    counts = ads.count_clicks(read_clicks(spark, source), *ads.USER_AD_DAY_KEYS)
    return counts.where(col("click_count") > BAN_THRESHOLD)


def clicks_without_prior_ban(spark: SparkSession, source: str) -> DataFrame:
    """Return the clicks from users who were not already banned at the start of the log."""
    banned_users = read_table(spark, source, PRIOR_BANS).toDF("member")
    is_banned = col("uid").cast("string") == col("member")
    clicks = read_clicks(spark, source).join(banned_users, is_banned, "left_anti")
    return clicks.select("log_partition", "log_offset", *CLICK_FIELDS)


def area_ad_clicks(spark: SparkSession, source: str) -> DataFrame:
    """Count each ad's clicks per day and area."""
    return ads.count_clicks(read_clicks(spark, source), "click_date", "area", "ads_id")


def area_leading_ads(spark: SparkSession, source: str) -> DataFrame:
    """Return the top three ads per day and area, one row per ad."""
    return ads.leading_ads(area_ad_clicks(spark, source))


def ad_minute_clicks(spark: SparkSession, source: str) -> DataFrame:
    """Count each ad's clicks per minute of the day, over the whole log."""
    clicks_with_minute = read_clicks(spark, source).withColumn(
        "minute", format_hour_minute("local_second")
    )
    return ads.count_clicks(clicks_with_minute, "ads_id", "minute")


def ad_minute_profiles(spark: SparkSession, source: str) -> DataFrame:
    """Return each ad's clicks per minute of the day, in the JSON format of the last-hour view."""
    return ads.minute_counts_json(ad_minute_clicks(spark, source))
