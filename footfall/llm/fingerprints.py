"""Merkle trees over the sections and paragraphs of documents.

Each node is a struct of its ``hash``, its length in ``chars`` and its ``children``. The levels
below the root are sections, paragraphs and sentences. Using sentences as leaves allows edits to be
located even in text without line breaks. The leaves cover the text without gaps or overlaps, so
equal root hashes imply equal texts.

Sections use content-defined chunking: a section ends at a blank line or after a paragraph whose
hash is below a threshold. Boundaries do not depend on position, so inserting a paragraph leaves
the other sections unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    create_map,
    explode,
    flatten,
    get,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    row_number,
    sha2,
    size,
    struct,
    substring_index,
    transform,
    when,
)

from footfall.llm.frames import slice_array, let, null_to_empty

_PARAGRAPH_PATTERN = r"[^\n]+\n*|\n+"
# Sentences under 40 characters are merged with the next one to bound the number of leaves.
_SENTENCE_PATTERN = r"(?s).{1,40}[^.!?]*[.!?]*\s*"
# A quarter of all hex digests sort before this value.
_SECTION_BOUNDARY_MARKER = "4"


def _chars(nodes: Column) -> Column:
    return aggregate(nodes, lit(0).cast("long"), lambda acc, node: acc + node["chars"])


def _hash(level: str, content: Column) -> Column:
    return sha2(concat(lit(f"{level}:"), content), 256).alias("hash")


def _parent_node(level: str, children: Column) -> Column:
    def build_node(nodes: Column) -> Column:
        hashes = array_join(nodes["hash"], "")
        return struct(
            _hash(level, hashes), _chars(nodes).alias("chars"), nodes.alias("children")
        )

    return let(children, build_node)


def _sentence_node(text: Column) -> Column:
    return struct(_hash("sentence", text), length(text).cast("long").alias("chars"))


def _paragraph_node(text: Column) -> Column:
    sentences = regexp_extract_all(text, lit(_SENTENCE_PATTERN), 0)
    return _parent_node("paragraph", transform(sentences, _sentence_node))


def _section_nodes(texts: Column) -> Column:
    def group_paragraphs(paragraphs: Column) -> Column:
        def section_end(paragraph: Column, index: Column) -> Column:
            is_boundary = (paragraph["hash"] < _SECTION_BOUNDARY_MARKER) | get(
                texts, index
            ).endswith("\n\n")
            return when(is_boundary | (index == size(paragraphs) - 1), index + 1)

        def split_sections(ends: Column) -> Column:
            def build_section(end: Column, index: Column) -> Column:
                start = coalesce(get(ends, index - 1), lit(0))
                return _parent_node("section", slice_array(paragraphs, start, end))

            return transform(ends, build_section)

        return let(
            F.filter(transform(paragraphs, section_end), lambda end: end.isNotNull()),
            split_sections,
        )

    return let(transform(texts, _paragraph_node), group_paragraphs)


def merkle_tree(text: Column) -> Column:
    """Build the Merkle tree of ``text``. Null and empty texts give a root with no children."""
    paragraphs = regexp_extract_all(coalesce(text, lit("")), lit(_PARAGRAPH_PATTERN), 0)
    return _parent_node("document", let(paragraphs, _section_nodes))


def tree_similarity(tree: Column, other: Column) -> Column:
    """Return the length-weighted Dice similarity of the distinct leaves. Equal roots score 1."""

    def distinct_leaf_keys(root: Column) -> Column:
        leaves = flatten(flatten(root["children"]["children"])["children"])
        # Encode leaves as strings so the set operations use hashing, not pairwise comparison.
        keys = transform(
            leaves, lambda leaf: concat_ws(":", leaf["chars"], leaf["hash"])
        )
        return array_distinct(keys)

    def total_length(keys: Column) -> Column:
        return aggregate(
            keys,
            lit(0.0),
            lambda acc, key: acc + substring_index(key, ":", 1).cast("long"),
        )

    def dice_coefficient(leaf_sets: Column) -> Column:
        shared = array_intersect(leaf_sets[0], leaf_sets[1])
        return 2 * total_length(shared) / total_length(flatten(leaf_sets))

    similarity = let(
        array(distinct_leaf_keys(tree), distinct_leaf_keys(other)), dice_coefficient
    )
    return when(tree["hash"] == other["hash"], 1.0).otherwise(similarity)


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, the Merkle ``tree`` and its root hash as ``fingerprint`` for each row.

    No shuffle is required. Null text is treated as empty, and long texts are not truncated. Ids may
    be null or duplicated, other columns are ignored, and empty input returns no rows.
    """
    trees = documents.select("doc_id", merkle_tree(null_to_empty()).alias("tree"))
    return trees.withColumn("fingerprint", col("tree.hash"))


def compare_versions(
    documents: DataFrame, *versions: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Compare ``text`` with the other text columns named in ``versions``.

    Returns the ``keep`` columns, ``n_chars``, ``fingerprint`` and, for each version, the similarity
    score ``near_<version>`` and ``<version>_fingerprint``. Edge cases are handled as in
    :func:`fingerprint_documents`.
    """
    trees = (merkle_tree(col(name)).alias(name) for name in ("text", *versions))
    return documents.select(*keep, *trees).select(
        *keep,
        col("text.chars").alias("n_chars"),
        col("text.hash").alias("fingerprint"),
        *(col(name)["hash"].alias(f"{name}_fingerprint") for name in versions),
        *(
            tree_similarity(col("text"), col(name)).alias(f"near_{name}")
            for name in versions
        ),
    )


def locate_edits(
    pairs: DataFrame, before: str = "before", after: str = "after"
) -> DataFrame:
    """Diff each row's two trees by sentence, returning ``doc_id``, ``change``, ``start``, ``end``.

    ``change`` is ``removed`` for a span of the old text and ``added`` for a span of the new text.
    Offsets are in code points, with ``end`` exclusive. Only subtrees missing from the other tree
    are traversed, so moved text is not reported as an edit. Duplicate rows are reported once, and
    rows with a null tree are skipped.
    """
    old, new = col(before), col(after)
    pair_key = struct("doc_id", old["hash"].alias("old"), new["hash"].alias("new"))
    trees_by_change = create_map(lit("removed"), old, lit("added"), new)
    nodes = (
        pairs.where(old["hash"] != new["hash"])
        .select(
            pair_key.alias("pair"), explode(trees_by_change).alias("change", "node")
        )
        .dropDuplicates(["pair", "change"])
        .withColumn("end", col("node.chars"))
        .repartition("pair")
    )
    sibling_window = Window.partitionBy("pair", "change", "start").orderBy("index")
    duplicate_window = Window.partitionBy("pair", "change", "node.hash").orderBy("end")
    match_window = Window.partitionBy("pair", "node.hash", "occurrence")
    start = (col("end") - col("node.chars")).alias("start")
    for _level in ("sections", "paragraphs", "sentences"):
        children = posexplode("node.children").alias("index", "node")
        nodes = (
            nodes.select("pair", "change", start, children)
            .withColumn("end", col("start") + F.sum("node.chars").over(sibling_window))
            .withColumn("occurrence", row_number().over(duplicate_window))
            .withColumn("sides", count("*").over(match_window))
            .where(col("sides") == 1)
        )
    return nodes.select("pair.doc_id", "change", start, "end")
