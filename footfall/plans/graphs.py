"""Graph analyses of products, pages and accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from footfall.functions.actions import has_order
from footfall.functions.numbers import sum_if
from footfall.operators.cliques import LinkSummary, summarise_links
from footfall.operators.communities import find_communities
from footfall.operators.components import connected_components
from footfall.operators.joins import join_dimension
from footfall.operators.pairs import with_group_size
from footfall.operators.propagation import solve_fixed_point
from footfall.plans.fraud import distinct_click_buckets
from footfall.plans.steps import (
    aggregate_steps,
    with_adjacent_steps,
    product_moves,
    build_product_steps,
)
from footfall.sources.actions import filter_session_actions
from footfall.sources.ad_log import read_clicks
from footfall.sources.schemas import ACTIONS
from footfall.sources.tables import read_table
from footfall.workspace import materialize


def rank_products(actions: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each clicked product's PageRank, using product transitions as weighted edges.

    Redistributing the rank of dangling nodes uniformly only scales the solution, so the scores
    are normalised at the end instead.
    """
    edge_counts = materialize(
        build_product_steps(actions).groupBy("source", "target").count()
    )
    nodes = (
        edge_counts.select("target", lit(1 - damping)).toDF("node", "base").distinct()
    )
    out_degrees = edge_counts.groupBy("source").agg(F.sum("count").alias("outgoing"))
    weight = damping * col("count") / col("outgoing")
    ranks = solve_fixed_point(
        nodes,
        join_dimension(edge_counts, out_degrees, "source").withColumn("weight", weight),
    )
    score = col("value") / ranks.agg(F.sum("value")).scalar()
    return ranks.select(col("node").alias("product_id"), score.alias("score"))


def product_importance(spark: SparkSession, source: str) -> DataFrame:
    """Score products by PageRank on the graph of product-to-product transitions."""
    return rank_products(read_table(spark, source, ACTIONS))


def detect_product_communities(actions: DataFrame) -> DataFrame:
    """Return the weighted degree and community of each product in the transition graph."""
    communities = find_communities(product_moves(actions).withColumn("weight", lit(1)))
    return communities.toDF("product_id", "strength", "community_id")


def product_communities(spark: SparkSession, source: str) -> DataFrame:
    """Group products into communities that visitors browse together."""
    return detect_product_communities(read_table(spark, source, ACTIONS))


def _count_markov_transitions(actions: DataFrame) -> DataFrame:
    """Count transitions per page to an order (``succeeds``), a ``next_page`` or exit (neither)."""
    tiebreakers = ["page_id", "is_order"]
    steps = aggregate_steps(
        filter_session_actions(actions).withColumn("is_order", has_order()), tiebreakers
    )
    next_transition = struct(
        when(~col("next.is_order"), col("next.page_id")).alias("next_page"),
        col("next.is_order").alias("succeeds"),
        lit(1).cast("long").alias("steps"),
    )
    self_loops = struct(
        col("page_id").alias("next_page"),
        lit(False).alias("succeeds"),
        (col("copies") - 1).alias("steps"),
    )
    return (
        with_adjacent_steps(steps, tiebreakers, next=1)
        .select("page_id", "is_order", inline(array(next_transition, self_loops)))
        .where(~col("is_order") & (col("steps") > 0))
        .groupBy("page_id", "next_page", "succeeds")
        .agg(F.sum("steps").alias("steps"))
    )


def compute_order_probabilities(actions: DataFrame) -> DataFrame:
    """Compute the probability that the Markov chain starting at each page ends in an order."""
    transition_counts = materialize(_count_markov_transitions(actions))
    pages = transition_counts.groupBy(col("page_id").alias("node")).agg(
        F.sum("steps").alias("step_count"),
        (sum_if(col("succeeds"), "steps") / F.sum("steps")).alias("base"),
    )
    edges = (
        transition_counts.where(col("next_page").isNotNull())
        .join(pages, col("page_id") == col("node"))
        .select(
            col("next_page").alias("source"),
            col("page_id").alias("target"),
            (col("steps") / col("step_count")).alias("weight"),
        )
    )
    probability = least(greatest("value", lit(0.0)), lit(1.0))
    return pages.join(solve_fixed_point(pages, edges), "node").select(
        col("node").alias("page_id"),
        "step_count",
        probability.alias("order_probability"),
    )


def page_order_probability(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each page's probability of leading to an order from the observed transitions."""
    return compute_order_probabilities(read_table(spark, source, ACTIONS))


def resolve_identities(actions: DataFrame) -> DataFrame:
    """Assign each user an identity: the connected component of accounts that share sessions.

    Each session links its users to its minimum user id, which avoids generating all user pairs.
    """
    session_users = materialize(actions.select("session_id", "user_id").distinct())
    shared_sessions = (
        session_users.groupBy("session_id")
        .agg(F.min("user_id").alias("a"), count("*").alias("users"))
        .where(col("users") > 1)
    )
    edges = join_dimension(session_users, shared_sessions, "session_id").select(
        "a", col("user_id").alias("b")
    )
    identities = connected_components(edges).withColumnRenamed("node", "user_id")
    return (
        session_users.select("user_id")
        .distinct()
        .join(identities, "user_id", "left")
        .select(
            "user_id",
            coalesce("component", "user_id").alias("identity_id"),
            coalesce("size", lit(1)).alias("identity_size"),
        )
    )


def linked_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Group accounts that share sessions, directly or transitively, into identities."""
    return resolve_identities(read_table(spark, source, ACTIONS))


def _group_identical_members(memberships: DataFrame, min_buckets: int) -> DataFrame:
    """Group members with identical sets of at least ``min_buckets`` click buckets.

    Sets are compared by a 128-bit fingerprint. Each ``member`` gets the size of its group
    (``twins``) and the group's minimum member as its representative (``stand_in``).
    """
    hashes = (bit_xor(xxhash64(lit(seed), "group")) for seed in (1, 2))
    members = (
        memberships.groupBy("member")
        .agg(array(*hashes).alias("fingerprint"), count("*").alias("beats"))
        .where(col("beats") >= min_buckets)
    )
    fingerprint_groups = members.groupBy("fingerprint").agg(
        F.min("member").alias("stand_in"), count("*").alias("twins")
    )
    return join_dimension(members, fingerprint_groups, "fingerprint").drop(
        "fingerprint"
    )


def summarise_synchronised_accounts(clicks: DataFrame, min_buckets: int) -> LinkSummary:
    """Summarise the links between users who share at least ``min_buckets`` click buckets.

    Accounts with identical buckets, such as a click farm, are compared through one representative.
    """
    buckets = materialize(distinct_click_buckets(clicks).toDF("member", "group"))
    shared_buckets = materialize(with_group_size(buckets).select("member", "group"))
    users = materialize(_group_identical_members(shared_buckets, min_buckets))
    representatives = users.where(col("member") == col("stand_in"))
    group_sizes = representatives.select("member", col("twins").alias("copies"))
    link_stats, edges = summarise_links(
        shared_buckets.join(group_sizes, "member"), min_buckets
    )
    partner_count = col("twins") - 1 + coalesce("partners", lit(0))
    max_shared = when(col("twins") > 1, col("beats")).otherwise(col("most_shared"))
    members = (
        join_dimension(
            users,
            link_stats.withColumnRenamed("member", "stand_in"),
            "stand_in",
            "left",
        )
        .select(
            "member", partner_count.alias("partners"), max_shared.alias("most_shared")
        )
        .where(col("partners") > 0)
    )
    return LinkSummary(members, edges.union(users.select("member", "stand_in")))


def find_rings(clicks: DataFrame, min_buckets: int = 5, min_size: int = 3) -> DataFrame:
    """Return the members of each fraud ring, a connected component of at least ``min_size`` users.

    Two users are linked when they share at least ``min_buckets`` click buckets.
    """
    users, edges = summarise_synchronised_accounts(clicks, min_buckets)
    rings = connected_components(edges).where(col("size") >= min_size)
    return (
        users.join(rings, col("member") == col("node"))
        .select("member", "component", "size", "partners")
        .toDF("uid", "ring_id", "ring_size", "link_count")
    )


def click_fraud_rings(spark: SparkSession, source: str) -> DataFrame:
    """Find rings of accounts with synchronised ad clicks, which the per-user threshold misses."""
    return find_rings(read_clicks(spark, source))
