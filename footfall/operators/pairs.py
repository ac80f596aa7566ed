"""Exact co-occurrence and set similarity joins that prune their input before generating pairs."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from footfall.functions.numbers import ceil_div
from footfall.operators.frames import shuffle_partitions
from footfall.operators.joins import join_dimension
from footfall.operators.ranking import with_row_number, top_k
from footfall.workspace import materialize

# Up to this group size, a direct self-join within the group is always cheaper.
SMALL_GROUP = 32

# Sets above this size are sorted in blocks.
LARGE_SET = 10_000


def with_group_size(rows: DataFrame) -> DataFrame:
    """Add ``group_size`` and drop single-member groups, which cannot produce a pair."""
    group_sizes = rows.groupBy("group").agg(count("*").alias("group_size"))
    return join_dimension(rows, group_sizes.where(col("group_size") > 1), "group")


def tiled_pairs(
    rows: DataFrame, may_lead: Column | None = None, tile: int = 256
) -> DataFrame:
    """Self-join on ``group``, returning structs ``a`` and ``b`` with ``a.member < b.member``.

    If ``may_lead`` is given, only rows matching it appear as ``a``. Each group is split into tiles
    of about ``tile`` by ``tile`` members to distribute the join across tasks.
    """
    row_struct = struct(*rows.columns)
    join_keys = ["group", "row", "column"]
    if may_lead is None:
        left_rows = rows = rows.withColumn("leaders", col("group_size"))
    else:
        left_counts = (
            rows.where(may_lead).groupBy("group").agg(count("*").alias("leaders"))
        )
        rows = join_dimension(rows, left_counts, "group")
        left_rows = rows.where(may_lead)

    def hash_to_tile(size_col: str) -> Column:
        return pmod(xxhash64("member"), ceil_div(size_col, tile))

    def explode_tiles(size_col: str) -> Column:
        return explode(sequence(lit(0), ceil_div(size_col, tile) - 1))

    left = left_rows.select(
        "group", hash_to_tile("leaders"), explode_tiles("group_size"), row_struct
    ).toDF(*join_keys, "a")
    right = rows.select(
        "group", explode_tiles("leaders"), hash_to_tile("group_size"), row_struct
    ).toDF(*join_keys, "b")
    return (
        left.repartition(shuffle_partitions(rows.sparkSession), *join_keys)
        # Force a sort-merge join: size estimates miss the replicated rows, so a broadcast is unsafe.
        .join(right.hint("merge"), join_keys)
        .where(col("a.member") < col("b.member"))
        .select("a", "b")
    )


def find_cooccurring_pairs(memberships: DataFrame, min_shared: int) -> DataFrame:
    """Find members ``a`` < ``b`` whose common groups have total weight ``shared`` >= ``min_shared``.

    ``memberships`` has one row per ``group`` and ``member``, with the group's ``weight``, and is
    read more than once. Each membership is expanded on its lower-degree side, as in Chiba and
    Nishizeki, "Arboricity and Subgraph Listing Algorithms" (1985): to the group's other members,
    or, for a large group (``is_crowd``) with more members than this member has groups, to the
    member's other groups. This avoids quadratic blowup for both huge groups and high-degree members.
    """
    sized_memberships = with_group_size(memberships)
    degrees = sized_memberships.groupBy("member").agg(
        count("*").alias("degree"), F.sum("weight").alias("total")
    )
    # The higher-degree member is a pair's left side. A group large for it is also large for the other.
    degree_desc_key = struct((-col("degree")).alias("rank"), col("member").alias("id"))
    eligible_memberships = materialize(
        join_dimension(
            sized_memberships, degrees.where(col("total") >= min_shared), "member"
        ).select(
            degree_desc_key.alias("member"),
            "group",
            "group_size",
            "weight",
            (col("group_size") > greatest("degree", lit(SMALL_GROUP))).alias(
                "is_crowd"
            ),
        )
    )
    has_large_groups = not eligible_memberships.where("is_crowd").isEmpty()
    pairs = tiled_pairs(
        eligible_memberships, may_lead=~col("is_crowd") if has_large_groups else None
    )
    pairs = pairs.select("a.member.id", "b.member.id", "a.weight").toDF(
        "a", "b", "weight"
    )
    if has_large_groups:
        pairs = pairs.unionByName(
            _find_pairs_in_large_groups(eligible_memberships, min_shared)
        )
    return (
        pairs.groupBy(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .agg(F.sum("weight").alias("shared"))
        .where(col("shared") >= min_shared)
    )


def _find_pairs_in_large_groups(memberships: DataFrame, min_shared: int) -> DataFrame:
    """Return one row per pair and shared large group, covering all pairs that reach ``min_shared``.

    Each large group is split into subgroups by its members' smaller groups, and pairs are generated
    only within a subgroup. A pair always appears in the subgroup of its smallest common group. That
    group can't be among a member's largest groups whose cumulative weight is below ``min_shared``,
    so those are not used as split keys.
    """
    large_groups = memberships.where("is_crowd")
    largest_groups = top_k(
        large_groups, ["member"], [desc("group_size"), desc("group")], min_shared - 1
    )
    cumulative_weight = F.sum("weight").over(
        Window.partitionBy("member").orderBy("place")
    )
    pruned_groups = largest_groups.withColumn("so_far", cumulative_weight).where(
        col("so_far") < min_shared
    )
    split_groups = memberships.join(pruned_groups, ["member", "group"], "left_anti")

    group_struct = struct("group_size", "group", "weight", "is_crowd")
    large_group = col("crowd")
    split_group = col("splitter")
    meets_threshold_alone = (split_group == large_group) & (
        large_group["weight"] >= min_shared
    )
    subgroups = (
        large_groups.select("member", group_struct.alias("crowd"))
        .join(split_groups.select("member", group_struct.alias("splitter")), "member")
        .where((split_group < large_group) | meets_threshold_alone)
        .withColumn("group", array(large_group["group"], split_group["group"]))
    )
    return (
        tiled_pairs(materialize(with_group_size(subgroups)))
        .select("a.member.id", "b.member.id", explode(array("a.crowd", "a.splitter")))
        .toDF("a", "b", "common")
        .where("common.is_crowd")
        .distinct()
        .select("a", "b", "common.weight")
    )


def _order_items_by_rarity(items: DataFrame, min_size: int) -> DataFrame:
    """Keep sets of at least ``min_size`` items and add ``size`` and ``position``, rarest first."""
    set_sizes = items.groupBy("member").agg(count("*").alias("size"))
    frequency_key = struct(
        count("*").alias("members"), pmod(xxhash64("group"), 64).alias("part")
    )
    sized_items = join_dimension(
        items, set_sizes.where(col("size") >= min_size), "member"
    )
    items_with_frequency = join_dimension(
        sized_items, items.groupBy("group").agg(frequency_key.alias("rarity")), "group"
    )
    block = struct(when(col("size") > LARGE_SET, col("rarity")))
    ranked_items = with_row_number(
        items_with_frequency, ["member"], block, ["rarity", "group"]
    )
    return ranked_items.select(
        "member", "group", "size", col("number").alias("position")
    )


def find_similar_sets(
    items: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Find members ``a`` < ``b`` whose sets of groups have ``jaccard`` similarity >= ``threshold``.

    ``items`` has one row per ``member`` and ``group``, and is read more than once. Uses prefix
    filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008):
    similar sets must overlap in a prefix of their rarest items, which is shorter still for the
    smaller set, so only prefixes generate candidates. Size and positional filters prune most
    candidates, and the rest are verified by exact overlap. There are no false negatives.
    """
    p, q = threshold.numerator, threshold.denominator
    ranked_items = materialize(_order_items_by_rarity(items, min_size))
    size = col("size")
    remaining_items = col("size") - col("position")
    prefixes = ranked_items.withColumns(
        {
            "member": struct("size", col("member").alias("id")),
            "suffix": ceil_div(size * p, q) - 1,
            "suffix_if_smaller": ceil_div(size * 2 * p, p + q) - 1,
        }
    ).where(remaining_items >= col("suffix"))
    a, b = col("a"), col("b")
    longer_suffix = greatest(a["suffix_if_smaller"], b["suffix"])
    max_remaining_overlap = least(
        a["size"] - a["position"], b["size"] - b["position"], longer_suffix
    )
    id_cols = "a.member.id", "b.member.id"
    candidates = (
        tiled_pairs(
            with_group_size(prefixes),
            may_lead=remaining_items >= col("suffix_if_smaller"),
        )
        .where(b["size"] * p <= a["size"] * q)
        .withColumn("sizes", a["size"] + b["size"])
        .groupBy(least(*id_cols).alias("a"), greatest(*id_cols).alias("b"), "sizes")
        .agg((count("*") + F.min(max_remaining_overlap)).alias("at_most"))
        .where(col("at_most") * (p + q) >= col("sizes") * p)
    )
    return (
        candidates.join(ranked_items.select(col("member").alias("a"), "group"), "a")
        .join(
            ranked_items.select(col("member").alias("b"), "group"),
            ["b", "group"],
            "left_semi",
        )
        .groupBy("a", "b", "sizes")
        .agg(count("*").alias("shared"))
        .where(col("shared") * (p + q) >= col("sizes") * p)
        .withColumn("jaccard", col("shared") / (col("sizes") - col("shared")))
        .drop("sizes")
    )
