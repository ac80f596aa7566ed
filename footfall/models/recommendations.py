"""Recommending products that a user has not clicked yet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    log,
    nth_value,
    pmod,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from footfall.functions.actions import is_product_click
from footfall.functions.numbers import ceil_div
from footfall.models import DEFAULT_CUTOFF
from footfall.operators.frames import bounded_shuffle_partitions, union_all
from footfall.operators.joins import join_dimension, join_skewed_dimension
from footfall.operators.ranking import with_row_number, top_k
from footfall.plans.steps import product_moves
from footfall.sources.actions import filter_timed_actions
from footfall.sources.schemas import ACTIONS
from footfall.sources.tables import read_table
from footfall.workspace import ScratchSpace, materialize

# The first pass only expands transitions with a probability of at least 1 / INITIAL_DEPTH, so at
# most this many neighbours per product. This affects performance only, not the result.
INITIAL_DEPTH = 256

# Number of candidates beyond a user's top k that may be scored exactly. Affects performance only.
RUNNERS_UP = 30

# Weight of global popularity relative to one product that the user clicked.
POPULARITY_WEIGHT = 4.0

# Added to each product's transition count, so that rarely seen products contribute less to scores.
SHRINKAGE = 20

_RANK_BLOCK_SIZE = 1000
_VOTES_PER_PART = 200_000
_USERS_PER_PART = 50_000

# A vote takes a fraction of an action row's memory, and even less while it is packed in an array.
_VOTES_PER_WIDE_ROW = 4
_PACKING_FACTOR = 8


def _to_fixed_point(value: Column) -> Column:
    """Scale to an integer, so that sums are order-independent and ties are deterministic."""
    return (value * 1e12).cast("long")


def _replace_ids_with_ranks(
    rows: DataFrame, product_ranks: DataFrame, column: str
) -> DataFrame:
    """Replace the product ids in ``column`` with their popularity ranks, which are more compact."""
    rank_lookup = product_ranks.select("product_id", "number").toDF(column, "_number")
    return (
        rows.join(rank_lookup, column)
        .withColumn(column, col("_number"))
        .drop("_number")
    )


def _compute_transition_probabilities(
    clicks: DataFrame, product_ranks: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Compute each ``source`` product's probability of a transition to or from each ``number``."""
    pair_keys = least("source", "target").alias("a"), greatest(
        "source", "target"
    ).alias("b")
    pairs = product_moves(clicks).groupBy(*pair_keys).count()
    both_directions = "inline(array(struct(a AS source, b AS number), struct(b AS source, a AS number)))"
    pairs = scratch.table(
        _replace_ids_with_ranks(
            _replace_ids_with_ranks(pairs, product_ranks, "a"), product_ranks, "b"
        )
    )
    counts = pairs.selectExpr(both_directions, "count")
    totals = counts.groupBy("source").agg((F.sum("count") + SHRINKAGE).alias("total"))
    probability = _to_fixed_point(col("count") / col("total")).alias("evidence")
    return join_dimension(counts, totals, "source").select(
        "source", "number", "total", probability
    )


def _rank_by_popularity(user_products: DataFrame) -> DataFrame:
    """Return each product's ``popularity`` and its rank as ``number``, most clicked first."""
    products = materialize(
        user_products.groupBy("product_id").agg(count("*").alias("users"))
    )
    block = struct(-col("users"), shiftright("product_id", 20))
    share = col("users") / products.agg(F.sum("users")).scalar()
    return with_row_number(products, [], block, ["product_id"]).select(
        col("number").cast("int"),
        "product_id",
        _to_fixed_point(POPULARITY_WEIGHT * share).alias("popularity"),
    )


def _rank_band() -> Column:
    return floor(log("number") * 1024)


def _build_popularity_levels(product_ranks: DataFrame) -> DataFrame:
    """Return the rank ranges with equal ``popularity``, bucketed by narrow rank ``band``.

    The result grows only with the square root of the click count, so it is safe to broadcast.
    """
    levels = product_ranks.groupBy(_rank_band().alias("band"), "popularity")
    return levels.agg(F.min("number").alias("first"), F.max("number").alias("last"))


def _build_votes(
    user_products: DataFrame,
    head_transitions: DataFrame,
    users: DataFrame,
    depth: int,
    width: int,
) -> DataFrame:
    """Build per-user votes (score contributions) as short parallel arrays ``number``, ``evidence``.

    The evidence is 0 for a popularity-only candidate, and null for an already clicked product.
    """
    bucket = pmod(
        F.hash("number"), ceil_div(least("total", lit(depth)), _RANK_BLOCK_SIZE)
    )
    transitions = sort_array(collect_list(struct("evidence", "number"))).alias("moves")
    packed = head_transitions.groupBy("source", bucket).agg(transitions)
    packed = packed.select("source", "moves.number", "moves.evidence")
    transition_votes = join_skewed_dimension(
        user_products, packed, "source", min_width=width // _PACKING_FACTOR
    ).drop("source")
    exclusions = user_products.selectExpr(
        "user_id", "array(source) AS number", "array(bigint(NULL)) AS evidence"
    )
    # Generate ranks in blocks, so that not even a crawler needs an array as long as the catalogue.
    block_end = least(col("start") + (_RANK_BLOCK_SIZE - 1), col("popular"))
    popularity_votes = (
        users.withColumn(
            "start", explode(sequence(lit(1), "popular", lit(_RANK_BLOCK_SIZE)))
        )
        .select("user_id", sequence("start", block_end).alias("number"))
        .withColumn("evidence", expr("array_repeat(0L, size(number))"))
    )
    return union_all([transition_votes, exclusions, popularity_votes])


def _compute_user_stats(
    user_products: DataFrame, source_stats: DataFrame, num_candidates: int
) -> DataFrame:
    """Compute each user's number of ``votes``, the number of ``popular`` products that guarantees
    ``num_candidates`` unclicked ones, and ``tail``: the most that tail transitions add to a score.
    """
    num_popular = (count("*") + num_candidates).cast("int")
    with_stats = join_dimension(user_products, source_stats, "source", "left").fillna(
        0, ["read", "next_best"]
    )
    return with_stats.groupBy("user_id").agg(
        num_popular.alias("popular"),
        (F.sum("read") + count("*") + num_popular).alias("votes"),
        F.sum("next_best").alias("tail"),
    )


def _find_heavy_users(users: DataFrame) -> DataFrame:
    """Return the few users with too many votes for one task, with their salt count as ``parts``."""
    salt_counts = users.select(
        "user_id", ceil_div("votes", _VOTES_PER_PART).alias("parts")
    )
    return broadcast(salt_counts.where("parts > 1"))


def _select_top_candidates(
    votes: DataFrame,
    users: DataFrame,
    popularity_levels: DataFrame,
    num_candidates: int,
    width: int,
) -> DataFrame:
    """Select each user's top ``num_candidates`` unclicked products by ``score``, including ties.

    Votes are shuffled as arrays, then exploded, summed and ranked in the same task, so the many
    user-product pairs are never shuffled. Heavy users such as crawlers are salted by product.
    """
    salted_votes_expr = """inline(IF(parts IS NULL, array(struct(0L AS part, number, evidence)),
        zip_with(number, evidence, (n, e) ->
            struct(n % parts AS part, array(n) AS number, array(e) AS evidence))))"""
    partition_keys = ["user_id", "part"]
    order_by = [desc("score")]
    scores = (
        votes.join(_find_heavy_users(users), "user_id", "left")
        .selectExpr("user_id", salted_votes_expr)
        .repartition(width, *partition_keys)
        .select(*partition_keys, posexplode("number").alias("at", "number"), "evidence")
        .withColumn("evidence", get("evidence", "at"))
        .groupBy(*partition_keys, "number")
        .agg(F.sum("evidence").alias("sum"), bool_or(isnull("evidence")).alias("known"))
        .where("NOT known")
        .withColumn("band", _rank_band())
        .join(broadcast(popularity_levels), "band")
        .where("number BETWEEN first AND last")
        .selectExpr(*partition_keys, "number", "sum + popularity AS score")
    )
    top_per_salt = top_k(
        scores, partition_keys, order_by, num_candidates, keep_ties=True
    ).drop("part", "place")
    return top_k(
        top_per_salt, ["user_id"], order_by, num_candidates, keep_ties=True
    ).drop("place")


def _prune_candidates(
    candidates: DataFrame, users: DataFrame, k: int, num_candidates: int
) -> DataFrame:
    """Keep the candidates that could reach a user's top ``k`` if they gained the full ``tail``.

    ``unmet`` is an upper bound on the score of any non-candidate, or null if none can qualify.
    """
    window = Window.partitionBy("user_id").orderBy(desc("score"))
    window = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    kth_score, last_score = (
        nth_value("score", rank).over(window) for rank in (k, num_candidates)
    )
    return (
        candidates.withColumns({"bar": kth_score, "last": last_score})
        .join(users, "user_id")
        .where("bar IS NULL OR score + tail >= bar")
        .selectExpr(
            "user_id", "number", "score", "IF(tail > 0, last + tail, NULL) AS unmet"
        )
    )


def _compute_residual_scores(
    candidates: DataFrame,
    user_sources: DataFrame,
    tail_transitions: DataFrame,
    width: int,
) -> DataFrame:
    """Compute the ``score`` that tail transitions from a user's products add to each candidate.

    The user's products are shuffled as a ``sources`` array to the task that holds the candidate's
    transitions. A product that is a candidate for very many users is salted and its transitions
    are replicated, but the number of extra rows never exceeds its number of users.
    """
    transition_counts = tail_transitions.groupBy("number").agg(
        count("*").alias("moves")
    )
    num_salts = ceil(col("count") / greatest("moves", lit(_USERS_PER_PART))).alias(
        "parts"
    )
    frequent_candidates = (
        candidates.groupBy("number").count().where(col("count") > _USERS_PER_PART)
    )
    hot_products = broadcast(
        frequent_candidates.join(transition_counts, "number").select(
            "number", num_salts
        )
    )
    candidate_rows = join_skewed_dimension(
        candidates.select("user_id", "number"), user_sources, "user_id"
    )
    transition_rows = tail_transitions.select(
        "number", array("source").alias("sources"), "evidence"
    )
    salt_expr = """explode(CASE WHEN parts IS NULL THEN array(0L)
        WHEN evidence IS NULL THEN array(pmod(xxhash64(user_id), parts))
        ELSE sequence(0L, parts - 1) END) AS part"""
    transition_keys = ["number", "part", "source"]
    return (
        union_all([candidate_rows, transition_rows])
        .join(hot_products, "number", "left")
        .selectExpr("number", salt_expr, "user_id", "sources", "evidence")
        .repartition(width, "number", "part")
        .withColumn("source", explode("sources"))
        .withColumn(
            "score",
            F.max("evidence").over(
                Window.partitionBy(xxhash64(*transition_keys), *transition_keys)
            ),
        )
        .where("evidence IS NULL AND score IS NOT NULL")
        .groupBy("number", "part", "user_id")
        .agg(F.sum("score").alias("score"))
        .drop("part")
    )


def _recommend_at_depth(
    user_products: DataFrame,
    transitions: DataFrame,
    product_ranks: DataFrame,
    k: int,
    depth: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the finalized recommendations and the ``user_products`` of users still pending.

    Candidates come from popularity and from head transitions, which have a probability of at least
    1 / ``depth``. The remaining tail transitions are only used to complete the candidates' scores.
    """
    with ScratchSpace() as scratch:
        is_head = col("evidence") >= _to_fixed_point(lit(1 / depth))
        num_candidates = k + RUNNERS_UP
        source_stats = scratch.table(
            transitions.groupBy("source").agg(
                count_if(is_head).alias("read"),
                F.max(when(~is_head, col("evidence"))).alias("next_best"),
            )
        )
        users, metrics = scratch.measured_table(
            _compute_user_stats(user_products, source_stats, num_candidates),
            votes=F.sum("votes"),
        )
        num_partitions = bounded_shuffle_partitions(
            user_products.sparkSession, (metrics["votes"] or 0) // _VOTES_PER_WIDE_ROW
        )
        votes = _build_votes(
            user_products, transitions.where(is_head), users, depth, num_partitions
        )
        top_candidates = _select_top_candidates(
            votes,
            users,
            _build_popularity_levels(product_ranks),
            num_candidates,
            num_partitions,
        )
        candidates = scratch.table(
            _prune_candidates(top_candidates, users, k, num_candidates)
        )
        user_sources = (
            user_products.join(
                source_stats.where("next_best IS NOT NULL"), "source", "left_semi"
            )
            .join(_find_heavy_users(users), "user_id", "left")
            .groupBy("user_id", col("source") % col("parts"))
            .agg(sort_array(collect_list("source")).alias("sources"))
            .select("user_id", "sources")
        )
        residual_scores = _compute_residual_scores(
            candidates, user_sources, transitions.where(~is_head), num_partitions
        )
        exact_scores = (
            union_all([candidates, residual_scores])
            .repartition(
                bounded_shuffle_partitions(
                    user_products.sparkSession, candidates.count()
                ),
                "user_id",
            )
            .groupBy("user_id", "number")
            .agg(F.sum("score").alias("score"), F.max("unmet").alias("unmet"))
        )
        ranked = top_k(exact_scores, ["user_id"], [desc("score")], k, keep_ties=True)
        ranked = ranked.selectExpr(
            "user_id", "number", "place AS rank", "score <= unmet AS doubtful"
        )
        recommendations = top_k(
            ranked.join(product_ranks, "number"), ["user_id"], ["rank", "product_id"], k
        )
        recommendations = scratch.table(
            recommendations.select("user_id", "place", "product_id", "doubtful")
        )
        pending_users = scratch.table(
            recommendations.where("doubtful").select("user_id").distinct()
        )
        finalized = materialize(
            recommendations.join(pending_users, "user_id", "left_anti").drop("doubtful")
        )
        return finalized, materialize(
            user_products.join(pending_users, "user_id", "left_semi")
        )


def recommend_products(
    actions: DataFrame,
    cutoff: int = DEFAULT_CUTOFF,
    k: int = 10,
    depth: int = INITIAL_DEPTH,
) -> DataFrame:
    """Recommend ``k`` unclicked products to each user with a product click before ``cutoff``.

    Each clicked product adds to the scores of the products browsed directly before or after it in
    any session. Popularity dominates where that signal is weak. The most probable transitions are
    expanded first, and the search deepens only for users whose result could still change, so a hot
    product doesn't multiply every user's rows.
    """
    clicks = filter_timed_actions(actions.where(is_product_click())).where(
        col("second") < cutoff
    )
    with ScratchSpace() as scratch:
        clicked = clicks.select("user_id", col("click_product_id").alias("product_id"))
        clicked = scratch.table(clicked.distinct())
        product_ranks = scratch.table(_rank_by_popularity(clicked))
        results = []
        transitions = scratch.table(
            _compute_transition_probabilities(clicks, product_ranks, scratch)
        )
        user_products = scratch.table(
            _replace_ids_with_ranks(
                clicked.toDF("user_id", "source"), product_ranks, "source"
            )
        )
        while not results or not user_products.isEmpty():
            finalized, user_products = _recommend_at_depth(
                user_products, transitions, product_ranks, k, depth
            )
            results.append(finalized)
            depth *= 16
    return union_all(results)


def product_recommendations(spark: SparkSession, source: str) -> DataFrame:
    """Recommend ten unclicked products to every user, based on product clicks."""
    return recommend_products(read_table(spark, source, ACTIONS))
