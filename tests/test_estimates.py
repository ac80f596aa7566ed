"""Test sketches, samples and graph scores against exact results."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from footfall.definitions import load_sql_definition
from footfall.plans import graphs, sketches
from footfall.plans.sessions import sample_sessions, session_sample_by_hour
from footfall.sources.schemas import ACTIONS
from footfall.sources.tables import read_table
from footfall.workspace import run_concurrently
from tests.comparing import collect_sorted_rows, run_sql, run_sql_to_pandas
from tests.rows import make_action, make_table_df


def join_with_exact(result, exact: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    estimated = result.toArrow().to_pandas()
    joined = estimated.merge(exact, on=keys, validate="1:1")
    assert len(joined) == len(estimated) == len(exact)
    return joined


def assert_within_tolerance(estimate: pd.Series, exact: pd.Series) -> None:
    error = (estimate - exact).abs()
    assert (error <= np.maximum(0.05 * exact, 2)).mean() >= 0.99
    assert (error <= np.maximum(0.15 * exact, 5)).all()


@pytest.mark.parametrize("shop", ["messy_shop", "large_shop"])
class TestSketches:
    @pytest.fixture
    def source(self, request, shop):
        return request.getfixturevalue(shop)

    def test_category_visitors(self, spark, source):
        sql = """SELECT action_date, click_category_id AS category_id, count(*) AS click_count,
                     count(DISTINCT user_id) AS users, count(DISTINCT session_id) AS sessions
                 FROM timed_actions WHERE kind = 'click' GROUP BY ALL"""
        keys = ["action_date", "category_id", "click_count"]
        exact = run_sql_to_pandas(source, sql)
        joined = join_with_exact(
            sketches.approx_category_visitors(spark, source), exact, keys
        )
        assert_within_tolerance(joined.user_estimate, joined.users)
        assert_within_tolerance(joined.session_estimate, joined.sessions)

    def test_reach(self, spark, source):
        sql = """SELECT DISTINCT ads_id, click_date,
                     count(*) OVER (ad RANGE CURRENT ROW) AS click_count,
                     count(DISTINCT uid) OVER (ad RANGE CURRENT ROW) AS day,
                     count(DISTINCT uid) OVER (ad RANGE INTERVAL 6 DAY PRECEDING) AS week,
                     count(DISTINCT uid) OVER ad AS total
                 FROM ad_clicks WINDOW ad AS (PARTITION BY ads_id ORDER BY click_date)"""
        keys = ["ads_id", "click_date", "click_count"]
        joined = join_with_exact(
            sketches.approx_ad_reach_rollup(spark, source),
            run_sql_to_pandas(source, sql),
            keys,
        )
        for period in ("day", "week", "total"):
            assert_within_tolerance(joined[f"{period}_reach"], joined[period])


def test_samples_one_percent_of_sessions_per_hour(spark, messy_shop):
    sql = "SELECT session_id, date_trunc('hour', min(ts)) AS hour FROM session_actions GROUP BY ALL"
    sessions = run_sql_to_pandas(messy_shop, sql).groupby("hour").session_id.agg(set)
    sample = collect_sorted_rows(session_sample_by_hour(spark, messy_shop))
    assert all(session in sessions[hour] for hour, _, _, session in sample)
    assert sorted(row[:3] for row in sample) == [
        (hour, i + 1, len(ids))
        for hour, ids in sessions.items()
        for i in range(math.ceil(len(ids) / 100))
    ]


def test_sample_is_deterministic_per_seed_and_unbiased_by_id(spark):
    rows = [make_action(i % 3600, session_id=f"{i:05}") for i in range(10_001)]
    actions = make_table_df(spark, ACTIONS, rows)
    sample = collect_sorted_rows(sample_sessions(actions))
    assert sorted(row[1] for row in sample) == list(range(1, 102))
    assert 4000 < np.mean([int(row[3]) for row in sample]) < 6000
    assert collect_sorted_rows(sample_sessions(actions.repartition(7))) == sample
    assert collect_sorted_rows(sample_sessions(actions, seed=1)) != sample


def read_product_moves(source: str) -> pd.DataFrame:
    return run_sql(source, load_sql_definition("product_moves")).to_pandas()


def test_product_importance_matches_reference_pagerank(spark, large_shop):
    sql = "SELECT DISTINCT click_product_id AS id FROM session_actions WHERE id > 0"
    products = pd.Index(run_sql_to_pandas(large_shop, sql).id)
    edges = read_product_moves(large_shop)
    sources = products.get_indexer(edges.source)
    targets = products.get_indexer(edges.target)
    num_nodes = len(products)
    out_degree = np.bincount(sources, minlength=num_nodes)
    scores = np.full(num_nodes, 1 / num_nodes)
    for _ in range(200):
        contributions = np.bincount(
            targets, scores[sources] / out_degree[sources], num_nodes
        )
        scores = 0.15 / num_nodes + 0.85 * (
            contributions + scores[out_degree == 0].sum() / num_nodes
        )
    actual = dict(collect_sorted_rows(graphs.product_importance(spark, large_shop)))
    assert actual == pytest.approx(dict(zip(products, scores)), rel=1e-8)


def test_order_probability_matches_markov_absorption_probability(spark, messy_shop):
    sql = """SELECT page_id, order_category_ids IS NOT NULL AS is_order,
                 lead(is_order, 1, false) OVER visit AS succeeds,
                 lead(page_id) OVER visit AS next_page
             FROM session_actions
             WINDOW visit AS (PARTITION BY session_id ORDER BY sec, page_id, is_order)
             QUALIFY NOT is_order"""
    transitions = run_sql_to_pandas(messy_shop, sql)
    probs = pd.Series(dtype=float)
    for _ in range(500):
        outcomes = (
            transitions.next_page.map(probs)
            .fillna(0.0)
            .where(~transitions.succeeds, 1.0)
        )
        probs = outcomes.groupby(transitions.page_id).mean()
    actual = collect_sorted_rows(
        graphs.compute_order_probabilities(read_table(spark, messy_shop, ACTIONS))
    )
    assert {
        page: count for page, count, _ in actual
    } == transitions.page_id.value_counts().to_dict()
    assert {page: prob for page, _, prob in actual} == pytest.approx(
        probs.to_dict(), rel=1e-8
    )


def test_communities_have_high_modularity_and_ignore_partitioning(spark, small_shop):
    actions = read_table(spark, small_shop, ACTIONS)
    edges = read_product_moves(small_shop)
    actual, repartitioned = run_concurrently(
        spark,
        lambda: collect_sorted_rows(graphs.detect_product_communities(actions)),
        lambda: collect_sorted_rows(
            graphs.detect_product_communities(actions.repartition(5))
        ),
    )
    assert actual == repartitioned
    products = pd.DataFrame(
        actual, [row[0] for row in actual], ["id", "strength", "community"]
    )
    endpoints = pd.concat([edges.source, edges.target])
    assert products.strength.to_dict() == endpoints.value_counts().to_dict()
    communities = products.groupby("community")
    assert (communities.id.transform("min") == products.community).all()
    internal_fraction = (
        edges.source.map(products.community) == edges.target.map(products.community)
    ).mean()
    assert (
        internal_fraction - ((communities.strength.sum() / (2 * len(edges))) ** 2).sum()
        >= 0.65
    )
