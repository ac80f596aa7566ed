"""Data quality checks: action validation, dimension key integrity and ad log health."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    unix_millis,
    unix_seconds,
    when,
)

from footfall.functions.actions import is_product_click, is_id_present
from footfall.functions.numbers import floor_div, sum_if
from footfall.functions.times import (
    MINUTE,
    MS_PER_SECOND,
    epoch_to_date,
    parse_date,
    parse_epoch_second,
)
from footfall.operators.frames import union_all
from footfall.operators.joins import join_dimension, join_skewed_dimension
from footfall.operators.ordered import with_lag_lead
from footfall.sources.ad_log import is_click, parse_records
from footfall.sources.schemas import ACTIONS, AD_LOG, CITIES, PRODUCTS, USERS
from footfall.sources.tables import read_table, read_tables

ORDER_LIST_COLUMNS = ("order_category_ids", "order_product_ids")
PAY_LIST_COLUMNS = ("pay_category_ids", "pay_product_ids")

_OFFSETS_PER_BLOCK = 1 << 20


def action_validation_rules() -> dict[str, Column]:
    """Map each validation rule name to a condition that is true when an action violates it."""
    has_category = is_id_present("click_category_id")
    has_product = is_id_present("click_product_id")
    kind_flags = (
        col("search_keyword").isNotNull(),
        has_category | has_product,
        coalesce(*ORDER_LIST_COLUMNS).isNotNull(),
        coalesce(*PAY_LIST_COLUMNS).isNotNull(),
    )
    # Searching for invalid syntax needs no backtracking, unlike matching an arbitrarily long list.
    malformed_pattern = r"[^0-9,]|(\A|,)(,|\z)"
    list_columns = (*ORDER_LIST_COLUMNS, *PAY_LIST_COLUMNS)
    return {
        "bad_time": parse_epoch_second("action_time").isNull(),
        "bad_date": parse_date("date").isNull(),
        "no_session": coalesce("session_id", lit("")) == "",
        "mixed_kind": sum(flag.cast("int") for flag in kind_flags) > 1,
        "half_click": has_category != has_product,
        "bad_list": coalesce(*list_columns).isNotNull()
        & concat_ws(",", *list_columns).rlike(malformed_pattern),
        "unknown_user": col("known_user_id").isNull(),
        "unknown_city": col("known_city_id").isNull(),
    }


def _distinct_dimension_keys(dimension: DataFrame, key: str) -> DataFrame:
    return dimension.select(key).distinct().withColumn(f"known_{key}", lit(True))


def check_actions(actions: DataFrame, users: DataFrame, cities: DataFrame) -> DataFrame:
    """Add ``broken_rules``: the names of the :func:`action_validation_rules` an action violates."""
    joined = join_skewed_dimension(
        actions, _distinct_dimension_keys(users, "user_id"), "user_id", "left"
    )
    joined = join_dimension(
        joined, _distinct_dimension_keys(cities, "city_id"), "city_id", "left"
    )
    rule_names = (
        when(is_violated, name).otherwise("")
        for name, is_violated in action_validation_rules().items()
    )
    violations = array_remove(array(*rule_names), "")
    return joined.select(*actions.columns, violations.alias("broken_rules"))


def _audit_dimension(
    name: str, actions: DataFrame, foreign_key: str, dimension: DataFrame, key: str
) -> DataFrame:
    action_counts = actions.groupBy(col(foreign_key).alias("key_id")).agg(
        count("*").alias("action_count")
    )
    dimension_counts = (
        dimension.groupBy(*dimension.columns)
        .count()
        .groupBy(col(key).alias("key_id"))
        .agg(F.sum("count").alias("dimension_rows"), count("*").alias("variants"))
    )
    problem = (
        when(col("dimension_rows") == 0, "missing")
        .when(col("variants") > 1, "conflicting")
        .otherwise("copied")
    )
    count_columns = ["dimension_rows", "action_count"]
    return (
        action_counts.join(dimension_counts, "key_id", "full")
        .fillna(0, count_columns)
        .where(col("dimension_rows") != 1)
        .select(
            lit(name).alias("dimension"),
            "key_id",
            problem.alias("problem"),
            *count_columns,
        )
    )


def audit_keys(
    actions: DataFrame, users: DataFrame, products: DataFrame, cities: DataFrame
) -> DataFrame:
    """Find dimension keys that are ``missing``, duplicated (``copied``) or ``conflicting``."""
    product_clicks = actions.where(is_product_click())
    audits = (
        _audit_dimension("user", actions, "user_id", users, "user_id"),
        _audit_dimension(
            "product", product_clicks, "click_product_id", products, "product_id"
        ),
        _audit_dimension("city", actions, "city_id", cities, "city_id"),
    )
    return union_all(audits)


def dimension_key_audit(spark: SparkSession, source: str) -> DataFrame:
    """Find the user, product and city ids that cause report joins to drop or duplicate actions."""
    return audit_keys(*read_tables(spark, source, ACTIONS, USERS, PRODUCTS, CITIES))


def measure_log_health(
    records: DataFrame, late_ms: int = MINUTE * MS_PER_SECOND
) -> DataFrame:
    """Measure volume, malformed records, offset gaps and lag per log partition and arrival date."""
    parsed = parse_records(records).select(
        "log_partition",
        "log_offset",
        epoch_to_date(unix_seconds("arrived_at")).alias("arrival_date"),
        is_click().alias("readable"),
        (unix_millis("arrived_at") - col("ms")).alias("lag"),
    )
    offset_bucket = floor_div("log_offset", _OFFSETS_PER_BLOCK)
    offset_gap = col("log_offset") - col("previous.log_offset") - 1
    return (
        with_lag_lead(
            parsed, ["log_partition"], ["log_offset"], offset_bucket, {"previous": -1}
        )
        .groupBy("log_partition", "arrival_date")
        .agg(
            count("*").alias("record_count"),
            count_if(~col("readable")).alias("unreadable_count"),
            sum_if(offset_gap > 0, offset_gap).alias("skipped_offsets"),
            count_if(col("lag") > late_ms).alias("late_count"),
            count_if(col("lag") < 0).alias("early_count"),
            F.max("lag").alias("max_lag_ms"),
        )
    )


def ad_log_health(spark: SparkSession, source: str) -> DataFrame:
    """Report ad log volume, malformed records, skipped offsets and lag per partition and day."""
    return measure_log_health(read_table(spark, source, AD_LOG))
