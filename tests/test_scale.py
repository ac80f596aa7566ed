"""Test query plan properties that affect performance at scale."""

from __future__ import annotations

import re
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from footfall.operators import pairs
from footfall.operators.joins import join_dimension
from footfall.plans import drilldown
from footfall.plans.attribution import attribute_linear
from footfall.plans.fraud import billable_ad_clicks
from footfall.plans.graphs import find_rings
from footfall.plans.regions import enrich_top_products
from footfall.plans.steps import with_adjacent_steps
from footfall.sources.schemas import ACTIONS, CITIES, PRODUCTS
from footfall.sources.tables import read_tables
from tests.comparing import assert_rows, get_physical_plan


@pytest.fixture
def as_if_large(spark):
    """Return a session with auto-broadcast and coalescing disabled and an 8 KB skew threshold."""
    session = spark.newSession()
    settings = {
        "shuffle.partitions": "16",
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.coalescePartitions.enabled": "false",
        "adaptive.advisoryPartitionSizeInBytes": "8k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    }
    for name, value in settings.items():
        session.conf.set(f"spark.sql.{name}", value)
    return session


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_shop, capsys):
    drilldown.category_counts(spark, small_shop).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "GreaterThanOrEqual(date,2018-11-01), LessThanOrEqual(date,2018-12-28)" in plan
    )
    assert "GreaterThanOrEqual(age,20), LessThanOrEqual(age,50)" in plan
    assert [schema.count(":") for schema in re.findall("ReadSchema: (.*)", plan)] == [
        5,
        2,
    ]


def test_rankings_apply_group_limit_before_shuffle(spark, small_shop):
    for query in (drilldown.area_leaders, drilldown.area_leading_ads):
        assert re.search(
            r"WindowGroupLimit .* Partial", get_physical_plan(query(spark, small_shop))
        )


def get_final_plan(df) -> str:
    df.collect()
    return get_physical_plan(df).partition("Initial Plan")[0]


def test_session_ordering_windows_share_one_scan(spark, small_shop):
    plan = get_final_plan(drilldown.session_jumps(spark, small_shop))
    assert len(re.findall("FileScan parquet .*session_id", plan)) == 1


def test_jump_counts_sorts_sessions_once(spark, small_shop):
    plan = get_final_plan(drilldown.jump_counts(spark, small_shop))
    assert len(re.findall(r"Sort \[.*action_time", plan)) == 1


def test_billing_scans_log_once_without_window_functions(spark, small_shop):
    plan = get_final_plan(billable_ad_clicks(spark, small_shop))
    assert len(re.findall("FileScan parquet .*value", plan)) == 1
    assert "Window" not in plan


def test_city_lists_are_aggregated_after_top_product_limit(spark, small_shop):
    tables = read_tables(spark, small_shop, ACTIONS, CITIES, PRODUCTS)
    plan = get_physical_plan(enrich_top_products(*tables))
    assert (
        plan.rindex("collect_list")
        < re.search(r"WindowGroupLimit .* Partial", plan).start()
    )


def test_dimension_join_allows_aqe_skew_join(as_if_large):
    key = when(col("id") % 2 == 0, 0).otherwise(col("id") % 1000).alias("key")
    facts = as_if_large.range(0, 100_000, 1, 8).select("id", key)
    joined = join_dimension(facts, facts.groupBy("key").count(), "key")
    assert joined.toArrow().num_rows == 100_000
    assert "skew=true" in get_physical_plan(joined)


def test_skewed_session_is_distributed_across_partitions(as_if_large):
    size = 400_000
    columns = ("'hot' AS session_id", "id * 9 AS second", "id % 7 AS page_id")
    steps = as_if_large.range(size).selectExpr(*columns)
    transitions = with_adjacent_steps(steps, previous=-1).where(
        col("second") - col("previous.second") == 9
    )
    partition_sizes = [
        row["count"]
        for row in transitions.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == size - 1
    assert max(partition_sizes) < size / 10


def test_find_rings_avoids_pair_explosion_on_identical_click_patterns(spark):
    # Three equal-sized click farms: the first shares five click times with each of the other two,
    # which share none with each other.
    farm_size = 30_000
    seconds = "array(sequence(0, 9), sequence(0, 4), sequence(5, 9))[int(id % 3)]"
    clicks = spark.range(3 * farm_size).selectExpr(
        "id AS uid", f"explode({seconds}) AS second"
    )
    rings = find_rings(clicks.selectExpr("uid", "1 AS ads_id", "second * 1000 AS ms"))
    expected = [
        (0, 3 * farm_size, 3 * farm_size - 1, farm_size),
        (0, 3 * farm_size, 2 * farm_size - 1, 2 * farm_size),
    ]
    assert_rows(rings.groupBy("ring_id", "ring_size", "link_count").count(), expected)


def test_users_sharing_only_popular_products_are_not_candidate_pairs(
    spark, monkeypatch
):
    tiled_pairs = pairs.tiled_pairs
    candidate_counts = []

    def spy_tiled_pairs(*args, **kwargs):
        candidate_counts.append((candidates := tiled_pairs(*args, **kwargs)).count())
        return candidates

    monkeypatch.setattr(pairs, "tiled_pairs", spy_tiled_pairs)
    products = "explode(array(-1, -2, -3, 2 * id, 2 * id + 1)) AS group"
    items = spark.range(20_000).selectExpr("id AS member", products)
    assert_rows(pairs.find_similar_sets(items, Fraction(1, 2)), [])
    assert candidate_counts == [0]


def test_linear_attribution_partitions_bot_clicks_and_keeps_millisecond_precision(
    as_if_large,
):
    # The first order is exactly one day after the bot's first click; the next is one second later.
    columns = "1 + id div 200000 AS uid", "id % 100 AS ads_id", "id AS ms"
    clicks = as_if_large.range(200_000).selectExpr(*columns)
    orders = as_if_large.range(2).selectExpr(
        "1L AS user_id",
        "'1970-01-02 00:00:0' || id AS action_time",
        "'1' AS order_category_ids",
    )
    credit = attribute_linear(clicks, orders)
    assert_rows(credit, [(ad, 0.02, 2000 + 1990, 2) for ad in range(100)])
    assert re.search(
        r"hashpartitioning\(uid#\w+, day#\w+, ads_id#\w+, 16\)",
        get_physical_plan(credit),
    )
