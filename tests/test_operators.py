"""Test the generic operators against brute-force reference implementations."""

from __future__ import annotations

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import array, col, desc, explode, lit, pmod, when, xxhash64

from footfall.functions.numbers import floor_div
from footfall.operators import pairs, propagation
from footfall.operators.communities import find_communities
from footfall.operators.components import connected_components
from footfall.operators.joins import as_of_join, build_follow_up_coverage, has_follow_up
from footfall.operators.ordered import (
    count_consecutive_pairs,
    with_lag_lead,
    with_run_start,
    with_rolling_sum,
)
from footfall.operators.ranking import with_row_number, top_k
from tests.comparing import assert_rows, collect_sorted_rows
from tests.rows import make_df


def generate_timeline(seed: int, size: int = 150) -> list[tuple[str, int]]:
    """Return distinct (key, time) pairs with positive and negative times, skewed to one key."""
    rng = Random(seed)
    return sorted({(rng.choice("aaaabc"), rng.randint(-300, 300)) for _ in range(size)})


def times_for_key(rows: list[tuple[str, int]], key: str) -> list[int]:
    return [time for row_key, time in rows if row_key == key]


@pytest.mark.parametrize("block_width", [1, 7, 40, 1000])
def test_lag_lead_crosses_block_boundaries(spark, block_width):
    rows = generate_timeline(1) + [(None, 5), (None, 90), (None, 90), (None, 90)]
    offsets = {"back": -1, "ahead": 1, "far": 3}
    expected = []
    for key in ("a", "b", "c", None):
        times = dict(enumerate(times_for_key(rows, key)))
        for index, time in times.items():
            expected.append(
                (key, time, *(times.get(index + n) for n in offsets.values()))
            )
    df = make_df(spark, "key string, time long", rows)
    block = floor_div("time", block_width)
    result = with_lag_lead(df, ["key"], ["time"], block, offsets)
    assert_rows(
        result.select("key", "time", *(f"{name}.time" for name in offsets)), expected
    )


@pytest.mark.parametrize("block_width", [1, 40, 1000])
def test_counts_consecutive_pairs_across_blocks_and_duplicates(spark, block_width):
    rows = [
        (key, t, t % 4, 1 + t % 3)
        for key, t in generate_timeline(1) + [(None, 5), (None, 90)]
    ]
    expected = Counter()
    for key in ("a", "b", "c", None):
        pages = [
            page
            for row_key, _, page, copies in rows
            if row_key == key
            for _ in range(copies)
        ]
        expected.update(pairwise([None, *pages]))
    df = make_df(spark, "key string, time long, page long, copies long", rows)
    result = count_consecutive_pairs(
        df, ["key"], ["time"], floor_div("time", block_width), "page"
    )
    totals = result.groupBy("previous", "page").sum("times")
    assert_rows(totals, [(*pair, count) for pair, count in expected.items()])


@pytest.mark.parametrize("width", [1, 6, 45])
def test_rolling_sum_includes_current_row_and_excludes_lower_bound(spark, width):
    rows = generate_timeline(2)
    expected = [
        (
            key,
            time,
            sum(t for t in times_for_key(rows, key) if time - width < t <= time),
        )
        for key, time in rows
    ]
    df = make_df(spark, "key string, time long", rows)
    assert_rows(with_rolling_sum(df, ["key"], "time", "time", width, "sum"), expected)


def test_run_start_handles_nested_intervals(spark):
    intervals = make_df(
        spark, "first long, last long", [(0, 50), (5, 6), (60, 60), (71, 80), (71, 72)]
    )
    runs = with_run_start(
        intervals.withColumn("key", lit(1)), ["key"], "first", "last", max_gap=10
    )
    assert_rows(
        runs.select("first", "run_start"), [(0, 0), (5, 0), (60, 0), (71, 71), (71, 71)]
    )


@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("same_time", [False, True])
def test_as_of_join_finds_nearest_match_within_horizon(spark, forward, same_time):
    left = generate_timeline(3)
    right = [(*row, tag) for tag in (2, 1) for row in generate_timeline(4, 40 * tag)]

    def find_nearest(key: str, time: int) -> tuple:
        candidates = (
            ((t - time) if forward else (time - t), t, tag)
            for k, t, tag in right
            if k == key
        )
        return min(
            (c for c in candidates if (not same_time) <= c[0] <= 9), default=(None,) * 3
        )[1:]

    joined = as_of_join(
        make_df(spark, "key string, time long", left),
        make_df(spark, "key string, time long, tag long", right),
        ["key"],
        "time",
        horizon=9,
        forward=forward,
        same_time=same_time,
    )
    assert_rows(
        joined.select("key", "time", "match.*"),
        [(*row, *find_nearest(*row)) for row in left],
    )


def test_coverage_flags_events_with_follow_up(spark):
    events = generate_timeline(5, 400)
    follow_ups = generate_timeline(6, 60)
    coverage = build_follow_up_coverage(
        make_df(spark, "key string, time long", follow_ups), ["key"], "time", 8
    )
    slotted = make_df(spark, "key string, time long", events).withColumn(
        "slot", floor_div("time", 8)
    )
    flagged = slotted.join(coverage, ["key", "slot"], "left").select(
        "key", "time", has_follow_up("time")
    )
    expected = [
        (k, t, any(t <= f <= t + 8 for f in times_for_key(follow_ups, k)))
        for k, t in events
    ]
    assert_rows(flagged, expected)


def test_row_number_is_continuous_across_blocks(spark):
    rows = generate_timeline(7)
    expected = [
        (k, t, times_for_key(rows, k).index(t) + 1, len(times_for_key(rows, k)))
        for k, t in rows
    ]
    df = make_df(spark, "key string, time long", rows)
    assert_rows(with_row_number(df, ["key"], floor_div("time", 50), ["time"]), expected)


def test_top_k_keeps_ties_only_when_requested(spark):
    df = make_df(
        spark, "key string, n long", [("a", 9), ("a", 5), ("a", 5), ("a", 1), (None, 1)]
    )
    without_ties = [("a", 9, 1), ("a", 5, 2), (None, 1, 1)]
    assert_rows(top_k(df, ["key"], [desc("n")], 2), without_ties)
    assert_rows(
        top_k(df, ["key"], [desc("n")], 2, keep_ties=True), [*without_ties, ("a", 5, 2)]
    )


def test_tiled_pairs_emits_each_pair_once(spark):
    df = make_df(
        spark,
        "group long, group_size long, member long",
        [(0, 23, m) for m in range(23)],
    )
    result = pairs.tiled_pairs(df, tile=4).select("a.member", "b.member")
    assert_rows(result, list(combinations(range(23), 2)))


@pytest.mark.parametrize("min_shared", [1, 3, 5])
def test_cooccurrence_weight_is_exact_for_small_and_large_groups(
    spark, monkeypatch, min_shared
):
    monkeypatch.setattr(pairs, "SMALL_GROUP", 2)
    rng = Random(min_shared)
    rows = []
    shared_weights = Counter()
    for group, size in enumerate([70, 60, 50, 50, 40, 35, *[1, 2, 5, 9] * 25]):
        members, weight = sorted(rng.sample(range(80), size)), rng.choice([1, 1, 1, 2])
        rows += [(group, member, weight) for member in members]
        shared_weights.update(dict.fromkeys(combinations(members, 2), weight))
    memberships = make_df(spark, "group long, member long, weight long", rows)
    result = pairs.find_cooccurring_pairs(memberships, min_shared)
    assert_rows(
        result, [(*pair, n) for pair, n in shared_weights.items() if n >= min_shared]
    )


def test_cooccurrence_avoids_pair_explosion_on_very_large_groups(spark):
    size = 200_000
    groups = explode(array(lit(-1), lit(-2), floor_div("member", 2))).alias("group")
    memberships = (
        spark.range(size).toDF("member").select("*", groups, lit(1).alias("weight"))
    )
    assert_rows(
        pairs.find_cooccurring_pairs(memberships, 3).groupBy("shared").count(),
        [(3, size // 2)],
    )


def test_cooccurrence_avoids_pair_explosion_on_many_distinct_large_groups(spark):
    hash_key = when(col("id") == 1, 0).otherwise(col("id"))
    group_ids = (pmod(xxhash64(hash_key, lit(n)), 40) + 40 * n for n in range(8))
    members = spark.range(25_000).withColumn("group", explode(array(*group_ids)))
    memberships = members.select(
        "group", col("id").alias("member"), lit(1).alias("weight")
    )
    assert_rows(pairs.find_cooccurring_pairs(memberships, 8), [(0, 1, 8)])


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(3, 10), Fraction(1)])
def test_similar_sets_finds_all_pairs_meeting_jaccard_threshold(
    spark, monkeypatch, threshold
):
    monkeypatch.setattr(pairs, "LARGE_SET", 8)
    rng = Random(8)
    sets = [set(rng.sample(range(18), rng.randint(1, 14))) for _ in range(70)]
    sets += sets[:5]
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
        if min(len(x), len(y)) >= 3 and len(x & y) >= threshold * len(x | y)
    ]
    items = make_df(
        spark,
        "member long, group long",
        [(m, g) for m, s in enumerate(sets) for g in s],
    )
    assert_rows(pairs.find_similar_sets(items, threshold, min_size=3), expected)


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = Random(9).sample(range(-100, 200), 300)
    edges = [
        *pairwise(chain),
        *((1050, leaf) for leaf in range(1000, 1040)),
        (5000, 5000),
    ]
    expected = [(node, -100, 300) for node in chain]
    expected += [(node, 1000, 41) for node in (*range(1000, 1040), 1050)]
    assert_rows(
        connected_components(make_df(spark, "a long, b long", edges * 2)), expected
    )


def test_fixed_point_solves_linear_system_with_split_hubs(spark, monkeypatch):
    monkeypatch.setattr(propagation, "LINKS_PER_PART", 4)
    rng, size = np.random.default_rng(0), 30
    weights = (rng.random((size, size)) < 0.05) + np.roll(np.eye(size), 1, axis=0)
    weights[:, 0] = 1
    weights, base = 0.85 * weights / weights.sum(axis=0), rng.random(size)
    edges = [(int(s), int(t), weights[t, s]) for t, s in np.argwhere(weights)]
    values = propagation.solve_fixed_point(
        make_df(spark, "node long, base double", list(enumerate(base))),
        make_df(spark, "source long, target long, weight double", edges),
    )
    expected = np.linalg.solve(np.eye(size) - weights, base)
    assert dict(collect_sorted_rows(values)) == pytest.approx(
        dict(enumerate(expected)), rel=1e-7
    )


def test_finds_one_community_per_clique_in_clique_chain(spark):
    cliques = [range(start, start + 6) for start in (0, 10, 20)]
    edges = [pair for clique in cliques for pair in combinations(clique, 2)] + [
        (5, 10),
        (15, 20),
    ]
    weighted_edges = make_df(spark, "source long, target long", edges).withColumn(
        "weight", lit(1)
    )
    communities = defaultdict(set)
    for node, _, community in collect_sorted_rows(find_communities(weighted_edges)):
        communities[community].add(node)
    assert communities == {clique[0]: set(clique) for clique in cliques}
