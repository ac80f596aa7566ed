"""Tests that per-task data and shuffle sizes stay small as the clickstream grows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import DataFrameWriter
from footfall.jobs import cleaning
from footfall.models import recommendations
from footfall.operators import frames, propagation
from footfall.operators.joins import join_skewed_dimension
from footfall.sources.schemas import ACTIONS
from tests.comparing import assert_rows, get_physical_plan
from tests.rows import make_action, make_df, make_table_df, write_source

ROWS_PER_TASK = 500


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(frames, "ROWS_PER_TASK", ROWS_PER_TASK)


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written to Parquet during the test."""
    original_parquet = DataFrameWriter.parquet
    plans = []

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.fixture
def guest_shop(tmp_path) -> str:
    """Write a skewed single-day source dataset with enough actions to fill ten tasks.

    The guest account has 90% of the actions, and every action appears twice.
    """
    actions = [
        make_action(
            n, user_id=1 if n % 10 else 2, session_id=f"s{n // 5}", page_id=n % 3
        )
        for n in range(5 * ROWS_PER_TASK)
    ]
    return write_source(
        tmp_path / "shop",
        user_visit_action=actions * 2,
        user_info=[
            {"user_id": 1, "age": 30},
            {"user_id": 1},
            {"user_id": 2, "age": 50},
        ],
        city_info=[{"city_id": 1}],
        task_conditions=[
            {"condition_id": 1, "params": '{targetPageFlow: "0,1,2"}'},
            {"condition_id": 2, "params": '{endAge: "40", targetPageFlow: "1,2,2"}'},
        ],
    )


def get_group_sizes(df, group_expr: str) -> list[int]:
    return list(Counter(row[0] for row in df.selectExpr(group_expr).collect()).values())


def test_skewed_join_distributes_hot_key_across_partitions(spark, small_tasks):
    fact_df = spark.range(5000).selectExpr(
        "id", "IF(id < 4000, 0, nullif(id, 4999)) AS key"
    )
    dim_df = make_df(
        spark, "key long, name string", [(0, "hot"), (4000, "a"), (4000, "b")]
    )
    joined_df = join_skewed_dimension(fact_df, dim_df, "key", "left")
    assert_rows(
        joined_df.groupBy("name").count(),
        [("hot", 4000), ("a", 1), ("b", 1), (None, 999)],
    )
    assert max(get_group_sizes(joined_df, "spark_partition_id()")) < 3 * ROWS_PER_TASK


def brute_force_recommendations(visits: list[tuple], k: int) -> list[tuple]:
    seen_by_user = defaultdict(set)
    transitions = defaultdict(Counter)
    for user, a, b in visits:
        seen_by_user[user] |= {a, b}
        if a != b:
            transitions[a][b] += 1
            transitions[b][a] += 1
    popularity = Counter(product for seen in seen_by_user.values() for product in seen)

    def score(seen: set, product: int) -> int:
        terms = [
            transitions[a][product]
            / (transitions[a].total() + recommendations.SHRINKAGE)
            for a in seen
        ]
        terms.append(
            recommendations.POPULARITY_WEIGHT
            * (popularity[product] / popularity.total())
        )
        return sum(int(term * 1e12) for term in terms)

    def get_top_k(seen: set) -> list[int]:
        return sorted(
            popularity.keys() - seen,
            key=lambda product: (-score(seen, product), product),
        )[:k]

    return [
        (user, *entry)
        for user, seen in seen_by_user.items()
        for entry in enumerate(get_top_k(seen), 1)
    ]


def test_recommendations_are_exact_without_shuffling_candidates(
    spark, monkeypatch, written_plans
):
    for name, value in {
        "RUNNERS_UP": 4,
        "_VOTES_PER_PART": 60,
        "_USERS_PER_PART": 5,
    }.items():
        monkeypatch.setattr(recommendations, name, value)
    rng = random.Random(3)
    visits = [
        [int(150 * rng.random() ** power) + 1 for power in (2, 3, 3)]
        for _ in range(500)
    ]
    actions = [
        make_action(
            step - 9,
            user_id=user,
            session_id=f"s{visit_index}",
            click_product_id=product,
        )
        for visit_index, (user, *products) in enumerate(visits)
        for step, product in enumerate(products)
    ]
    actual_df = recommendations.recommend_products(
        make_table_df(spark, ACTIONS, actions), k=3, depth=40
    )
    assert_rows(actual_df, brute_force_recommendations(visits, 3))
    shuffle_pattern = (
        r"Exchange .*\n.*keys=\[user_id[^]]*(product_id|number).*partial_sum\(evidence"
    )
    assert not re.search(shuffle_pattern, "".join(written_plans))


def test_validation_splits_skewed_user_across_write_tasks(
    spark, small_tasks, guest_shop, tmp_path
):
    counts_df = cleaning.action_validation(spark, guest_shop, f"{tmp_path}/judged")
    assert_rows(counts_df.where("action_count > 0"), [("accepted", 10 * ROWS_PER_TASK)])
    rows_per_file = get_group_sizes(
        spark.read.parquet(f"{tmp_path}/judged"), "input_file_name()"
    )
    assert max(rows_per_file) < 3 * ROWS_PER_TASK


def test_propagation_limits_partition_count_to_cores_or_memory_needs(
    spark, monkeypatch, written_plans
):
    monkeypatch.setattr(frames, "_ROWS_WORTH_A_TASK", 1)
    session = spark.newSession()
    cores = spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.shuffle.partitions", 4 * cores)
    nodes_df = session.range(4 * cores + 1).selectExpr("id AS node", "1D AS base")
    edges_df = session.range(4 * cores).selectExpr(
        "id + 1 AS source", "0L AS target", "0.5D AS weight"
    )
    assert_rows(
        propagation.solve_fixed_point(nodes_df, edges_df).where("node = 0"),
        [(0, 1.0 + 2 * cores)],
    )
    partition_counts = re.findall(
        r"hashpartitioning\(target#\w+, (\d+)\)", "".join(written_plans)
    )
    assert set(partition_counts) == {str(cores)}
    assert (
        propagation._choose_num_partitions(
            session, 9 * cores * propagation.LINKS_PER_TASK
        )
        == 9 * cores
    )


def test_high_volume_day_is_deduplicated_in_small_tasks(spark, small_tasks, guest_shop):
    rows_per_file = get_group_sizes(
        cleaning.typed_action_table(spark, guest_shop), "input_file_name()"
    )
    assert sum(rows_per_file) == 5 * ROWS_PER_TASK
    assert max(rows_per_file) < ROWS_PER_TASK


@pytest.fixture
def no_broadcasts(spark):
    """Return a Spark session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def shuffled_join_keys(plan: str) -> set[str]:
    keys = re.findall(r"(?:SortMerge|ShuffledHash)Join \[(.*?)\], .*Inner", plan)
    return {re.sub(r"#\w+", "", key) for key in keys}
