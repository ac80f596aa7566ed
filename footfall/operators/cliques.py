"""Degrees and connectivity of the graph that links members with enough groups in common.

A cluster of near-duplicate members has quadratically many links, so links are not materialized.
Members whose largest groups are the same form a clique, which is split into *blocks*. The pair
search runs on whole blocks. Each resulting block pair (a *tile*) is compared within one task, which
emits only a count per member and one edge between the blocks.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    lit,
    pmod,
    reverse,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from footfall.functions.numbers import ceil_div
from footfall.operators.frames import shuffle_partitions
from footfall.operators.joins import join_dimension
from footfall.operators.pairs import find_cooccurring_pairs, with_group_size
from footfall.workspace import ScratchSpace, materialize

# Target block size in groups, and the fixed overhead that each member adds to that size.
BLOCK_GROUPS, _MEMBER_OVERHEAD = 2**15, 128

# A member with more groups is "unlisted": it gets its own block and its groups are not collected
# into an array.
LISTED_GROUPS = 2**12


class LinkSummary(NamedTuple):
    """Per-member link statistics and a reduced edge list.

    ``members``: each linked ``member``, its number of ``partners``, and ``most_shared``, the
    maximum number of groups shared with any partner.

    ``edges``: pairs ``a``, ``b`` with the same connected components as the full set of links.
    """

    members: DataFrame
    edges: DataFrame


def _with_clique(memberships: DataFrame, min_shared: int) -> DataFrame:
    """Return members in at least ``min_shared`` groups, with ``clique`` and hashed ``groups``."""
    members = (
        memberships.groupBy("member", "copies")
        .count()
        .where(col("count") >= min_shared)
    )
    listed_members = members.where(col("count") <= LISTED_GROUPS).select("member")
    group_entry = struct("group_size", xxhash64("group").alias("hash"))
    group_lists = (
        join_dimension(memberships, listed_members, "member", "left_semi")
        .groupBy("member")
        .agg(sort_array(collect_list(group_entry), asc=False)["hash"].alias("groups"))
    )
    singleton_key = when(col("groups").isNull(), col("member"))
    clique = struct(
        F.slice("groups", 1, min_shared).alias("largest"), singleton_key.alias("alone")
    )
    return members.join(group_lists, "member", "left").withColumn("clique", clique)


def _blocks(members: DataFrame) -> DataFrame:
    """Split cliques into blocks of ``members``, using the smallest member as the ``block`` id."""
    weight = F.sum(col("count") + _MEMBER_OVERHEAD)
    block_counts = members.groupBy("clique").agg(
        ceil_div(weight, BLOCK_GROUPS).alias("parts")
    )
    member_list = collect_list(struct("member", "copies", "groups"))
    return (
        join_dimension(members, block_counts, "clique")
        .groupBy("clique", pmod(xxhash64("member"), "parts"))
        .agg(F.min("member").alias("block"), member_list.alias("members"))
        .select("block", "members")
    )


def _get_block_groups(memberships: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return each block as a ``member`` of every group that any of its members belongs to."""
    first_member = col("members")[0]
    header = struct(
        "block",
        (size("members") == 1).alias("is_single"),
        first_member["groups"].isNull().alias("is_unlisted"),
        first_member["copies"].alias("copies"),
    )
    member_to_block = blocks.select(
        header.alias("header"), explode("members.member").alias("member")
    )
    block_groups = join_dimension(memberships, member_to_block, "member").select(
        "group", col("header").alias("member")
    )
    return block_groups.distinct().withColumn("weight", lit(1))


def _find_shared_groups(tiles: DataFrame, block_groups: DataFrame) -> DataFrame:
    """Collect the group hashes common to both blocks of each tile that has an unlisted member."""
    memberships = block_groups.select("member.block", "group")
    sides = array("a.block", "b.block")
    sides = when(col("a.is_unlisted"), reverse(sides)).otherwise(sides)
    return (
        tiles.where("a.is_unlisted OR b.is_unlisted")
        .select("a.block", "b.block", sides[0], sides[1])
        .toDF("block_a", "block_b", "listed", "unlisted")
        .join(memberships.toDF("listed", "group"), "listed")
        .join(memberships.toDF("unlisted", "group"), ["unlisted", "group"], "left_semi")
        .groupBy("block_a", "block_b")
        .agg(collect_list(xxhash64("group")).alias("common"))
    )


def _find_links_in_tiles(
    tiles: DataFrame, blocks: DataFrame, block_groups: DataFrame, min_shared: int
) -> DataFrame:
    """Find the links between each tile's blocks and within each block. Links are never shuffled."""
    keys = ["block_a", "block_b"]
    self_pairs = blocks.where(size("members") > 1).select("block", "block")
    shared_count = size(
        array_intersect(*(coalesce(f"{side}.groups", "common") for side in "ab"))
    )
    return (
        tiles.select("a.block", "b.block")
        .toDF(*keys)
        .union(self_pairs.toDF(*keys))
        .join(_find_shared_groups(tiles, block_groups), keys, "left")
        # Force sort-merge joins: near-duplicate group lists compress so well that their size on
        # disk is no guide to whether a broadcast is safe.
        .join(blocks.toDF("block_a", "members_a").hint("merge"), "block_a")
        .join(blocks.toDF("block_b", "members_b").hint("merge"), "block_b")
        .repartition(shuffle_partitions(blocks.sparkSession), *keys)
        .select(*keys, "common", "members_b", explode("members_a").alias("a"))
        .select(*keys, "common", "a", explode("members_b").alias("b"))
        .where("block_a != block_b OR a.member < b.member")
        .select(
            *keys,
            "a.member",
            "a.copies",
            "b.member",
            "b.copies",
            shared_count.alias("shared"),
        )
        .where(col("shared") >= min_shared)
    )


def _aggregate_links(links: DataFrame) -> DataFrame:
    """Aggregate links in one pass into a row per ``member`` and per (block, ``other`` block)."""

    def build_entry(member_col: str, partners_col: str, other: Column) -> Column:
        fields = {
            "member": col(member_col),
            "partners": col(partners_col),
            "other": other,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    member_entries = build_entry("a", "copies_b", lit(None)), build_entry(
        "b", "copies_a", lit(None)
    )
    edge_entry = build_entry("block_a", "copies_b", col("block_b"))
    return (
        links.toDF("block_a", "block_b", "a", "copies_a", "b", "copies_b", "shared")
        .select("shared", inline(array(*member_entries, edge_entry)))
        .groupBy("member", "other")
        .agg(F.sum("partners").alias("partners"), F.max("shared").alias("most_shared"))
    )


def summarise_links(memberships: DataFrame, min_shared: int) -> LinkSummary:
    """Summarise the links between members that have at least ``min_shared`` groups in common.

    ``memberships`` has one row per ``group`` and ``member``, and is read more than once. Partner
    counts are weighted by each partner's number of ``copies``. Within a tile, groups are compared
    as 64-bit hashes.
    """
    with ScratchSpace() as scratch:
        sized_memberships = scratch.table(with_group_size(memberships))
        blocks = materialize(
            _blocks(scratch.table(_with_clique(sized_memberships, min_shared)))
        )
        block_groups = scratch.table(_get_block_groups(sized_memberships, blocks))
        block_pairs = scratch.table(find_cooccurring_pairs(block_groups, min_shared))
        is_direct_link = col("a.is_single") & col("b.is_single")
        direct_links = block_pairs.where(is_direct_link).select(
            "a.block", "b.block", "a.block", "a.copies", "b.block", "b.copies", "shared"
        )
        tile_links = _find_links_in_tiles(
            block_pairs.where(~is_direct_link), blocks, block_groups, min_shared
        )
        link_stats = materialize(_aggregate_links(direct_links.union(tile_links)))
    is_edge = col("other").isNotNull()
    intra_block_edges = blocks.select("block", explode("members.member")).toDF("a", "b")
    edges = intra_block_edges.union(link_stats.where(is_edge).select("member", "other"))
    return LinkSummary(link_stats.where(~is_edge).drop("other"), edges)
