"""Declared schemas of the input tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ACTIONS = "user_visit_action"
USERS = "user_info"
PRODUCTS = "product_info"
CITIES = "city_info"
AD_LOG = "ads_log"
TASK_CONDITIONS = "task_conditions"
PRIOR_BANS = "prior_bans"
FRAUD_REVIEWS = "fraud_reviews"

_STRING = StringType()
_LONG = LongType()


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


SCHEMAS = {
    ACTIONS: _build_schema(
        date=_STRING,
        user_id=_LONG,
        session_id=_STRING,
        page_id=_LONG,
        action_time=_STRING,
        search_keyword=_STRING,
        click_category_id=_LONG,
        click_product_id=_LONG,
        order_category_ids=_STRING,
        order_product_ids=_STRING,
        pay_category_ids=_STRING,
        pay_product_ids=_STRING,
        city_id=_LONG,
    ),
    USERS: _build_schema(
        user_id=_LONG,
        username=_STRING,
        name=_STRING,
        age=IntegerType(),
        professional=_STRING,
        gender=_STRING,
    ),
    PRODUCTS: _build_schema(
        product_id=_LONG, product_name=_STRING, extend_info=_STRING
    ),
    CITIES: _build_schema(city_id=_LONG, city_name=_STRING, area=_STRING),
    AD_LOG: _build_schema(
        log_offset=_LONG, log_partition=_LONG, arrived_at=TimestampType(), value=_STRING
    ),
    TASK_CONDITIONS: _build_schema(condition_id=_LONG, params=_STRING),
    PRIOR_BANS: _build_schema(uid=_STRING),
    FRAUD_REVIEWS: _build_schema(user_id=_LONG, is_fraud=BooleanType()),
}
