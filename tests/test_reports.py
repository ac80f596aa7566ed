"""Test the batch reports on small inputs with hand-computed results."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import lit

from footfall.functions.city_split import register_city_count
from footfall.functions.numbers import percent
from footfall.jobs.reports import (
    offline_reports_job,
    top_products_per_area,
)
from footfall.plans.regions import enrich_top_products
from footfall.plans.selection import filter_actions
from footfall.sources.conditions import Conditions
from footfall.sources.schemas import ACTIONS, USERS
from tests.comparing import assert_rows
from tests.rows import make_action, make_df, make_table_df


def make_weighted_actions(spark, rows):
    return make_table_df(spark, ACTIONS, rows).withColumn("weight", lit(1))


def test_unset_bounds_keep_null_dates_and_ages_but_not_unknown_users(spark):
    actions = make_table_df(
        spark, ACTIONS, [make_action(user_id=user, date=None) for user in (1, 2, 3)]
    )
    users = make_table_df(
        spark, USERS, [{"user_id": 1}, {"user_id": 2, "age": 0}, {"user_id": 2}]
    )

    def select_user_ids(**bounds):
        return filter_actions(actions, users, Conditions(**bounds)).select("user_id")

    assert_rows(select_user_ids(start_date="", end_age=""), [(1,), (2,), (2,)])
    assert_rows(select_user_ids(end_age=0), [(2,)])
    assert_rows(select_user_ids(end_date="9"), [])


@pytest.mark.parametrize("known", [range(6), range(3, 6)])
def test_top_products_keep_ties_and_drop_unknown_products_without_reranking(
    spark, known
):
    click_cities_by_product = ["aaaaaaaaa", "aaabbc", "aabb", "aac", "bbb", "ab"]
    remarks = {
        1: "a点击数：3,占比：50.0%,b点击数：2,占比：33.3%,其他点击数：1,占比：16.7%",
        2: "a点击数：2,占比：50.0%,b点击数：2,占比：50.0%,其他点击数：0,占比：0.0%",
        3: "a点击数：2,占比：66.7%,c点击数：1,占比：33.3%,其他点击数：0,占比：0.0%",
        4: "b点击数：3,占比：100.0%,其他点击数：0,占比：0.0%",
    }
    rows = [
        make_action(click_product_id=product, city_id=ord(city))
        for product, city_names in enumerate(click_cities_by_product)
        for city in city_names
    ]
    city_rows = [(ord(name), name, "N") for name in "abc"]
    cities = make_df(spark, "city_id long, city_name string, area string", city_rows)
    products = make_df(
        spark, "product_id long, product_name string", [(p, "p") for p in known]
    )
    report = enrich_top_products(make_table_df(spark, ACTIONS, rows), cities, products)
    expected = [
        (product, remark) for product, remark in remarks.items() if product in known
    ]
    assert_rows(report.select("product_id", "city_remark"), expected)


def test_weighted_city_count_sql_sums_duplicate_names_and_never_lists_null(spark):
    register_city_count(spark)
    summary = spark.sql("""SELECT weighted_city_count(collect_list(struct(town, n)))
           FROM VALUES ('a', 1), ('b', 1), ('a', 1), (NULL, 5) AS counts(town, n)""")
    assert (
        summary.first()[0]
        == "a点击数：2,占比：25.0%,b点击数：1,占比：12.5%,其他点击数：5,占比：62.5%"
    )


def test_percent_rounds_half_up(spark):
    shares = make_df(
        spark, "part long, whole long", [(23, 80), (1, 2000), (1, 2001), (1, 0)]
    )
    assert shares.select(percent("part", "whole")).collect() == [
        (28.8,),
        (0.1,),
        (0.0,),
        (None,),
    ]


def test_parses_conditions_from_lenient_json(spark):
    text = '{startDate:"2018-11-01", "endDate":null, endAge:"", startAge:20, targetPageFlow:"1,2"}'
    expected = Conditions(start_date="2018-11-01", start_age="20", page_flow=("1", "2"))
    assert Conditions.from_json(spark, text) == expected


@pytest.mark.parametrize(
    "text", ['{startAge:"adult"}', '{startDate:"2018', "[]", "{} and more"]
)
def test_rejects_invalid_conditions(spark, text):
    with pytest.raises(ValueError, match="unusable conditions"):
        Conditions.from_json(spark, text)


def test_city_count_sql_accepts_unweighted_names(spark):
    register_city_count(spark)
    remarks = spark.sql(
        """SELECT city_count(collect_list(town)), city_count(collect_list(town), count(*))
           FROM VALUES ('a'), ('a'), (NULL), (NULL) AS clicks(town)"""
    )
    expected = (
        "a点击数：2,占比：100.0%,其他点击数：0,占比：0.0%",
        "a点击数：2,占比：50.0%,其他点击数：2,占比：50.0%",
    )
    assert_rows(remarks, [expected])
