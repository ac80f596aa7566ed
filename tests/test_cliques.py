"""Test link summaries against brute force and on a click farm of near-duplicate accounts."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import DataFrameWriter

from footfall.operators import cliques
from footfall.plans.graphs import find_rings
from tests.comparing import assert_rows, collect_sorted_rows
from tests.rows import make_df


def equivalence_classes(edges) -> set[frozenset]:
    classes: dict[int, frozenset] = {}
    for a, b in edges:
        if a != b:
            merged = classes.get(a, frozenset([a])) | classes.get(b, frozenset([b]))
            classes.update(dict.fromkeys(merged, merged))
    return set(classes.values())


@pytest.mark.parametrize("min_shared", [2, 5])
def test_link_summary_matches_brute_force(spark, monkeypatch, min_shared):
    monkeypatch.setattr(cliques, "BLOCK_GROUPS", 700)
    monkeypatch.setattr(cliques, "LISTED_GROUPS", 12)
    rng = random.Random(min_shared)
    farm_users = [
        rng.sample(range(start, start + 9), 6)
        for start in (0, 6, 200)
        for _ in range(50)
    ]
    organic_users = [rng.sample(range(100), rng.randint(1, 8)) for _ in range(80)]
    bots = [rng.sample(range(60), 40) for _ in range(3)]
    all_users = farm_users + organic_users + bots
    groups = dict(enumerate(map(set, rng.sample(all_users, len(all_users)))))
    weights = {member: rng.randint(1, 3) for member in groups}
    rows = [
        (member, group, weights[member])
        for member in groups
        for group in groups[member]
    ]

    memberships = make_df(spark, "member long, group long, copies long", rows)
    members, edges = cliques.summarise_links(memberships, min_shared)

    links = {
        a: {
            b: n
            for b in groups
            if a != b and (n := len(groups[a] & groups[b])) >= min_shared
        }
        for a in groups
    }
    expected = [
        (a, sum(map(weights.get, overlaps)), max(overlaps.values()))
        for a, overlaps in links.items()
        if overlaps
    ]
    assert_rows(members, expected)
    assert equivalence_classes(collect_sorted_rows(edges)) == equivalence_classes(
        (a, b) for a in links for b in links[a]
    )


def test_near_duplicate_accounts_do_not_materialise_all_pairs(spark, monkeypatch):
    write, row_counts = DataFrameWriter.parquet, []

    def write_and_count(writer, path):
        write(writer, path)
        row_counts.append(spark.read.schema(writer._df.schema).parquet(path).count())

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    # Every account clicks in the last five time buckets. Its ID is a bitmask over the first eleven.
    num_accounts, seconds = 2**11, 16
    clicks = spark.range(num_accounts).selectExpr(
        "id", f"explode(sequence(0, {seconds - 1})) AS second"
    )
    clicks = clicks.where("second >= 11 OR getbit(id, second) = 1")
    rings = find_rings(
        clicks.selectExpr("id AS uid", "1 AS ads_id", "second * 1000 AS ms")
    )
    assert_rows(
        rings, [(uid, 0, num_accounts, num_accounts - 1) for uid in range(num_accounts)]
    )
    assert max(row_counts) <= num_accounts * seconds
