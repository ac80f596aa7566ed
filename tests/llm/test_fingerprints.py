"""Tests for Merkle tree document fingerprints."""

from pyspark.sql.functions import col

from footfall.llm.fingerprints import (
    compare_versions,
    fingerprint_documents,
    locate_edits,
    merkle_tree,
)
from tests.comparing import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.rows import make_df

TEXT = generate_text(1, 2400)
INSERTED_PARAGRAPH = "This paragraph of a single sentence was put in later.\n"
INSERT_OFFSET = TEXT.index("\n", 3000) + 1
EXTENDED_TEXT = TEXT[:INSERT_OFFSET] + INSERTED_PARAGRAPH + TEXT[INSERT_OFFSET:]


def test_root_hashes_match_iff_texts_are_equal(spark):
    texts = [
        TEXT,
        TEXT + "\n",
        TEXT + " ",
        "\n" + TEXT,
        "a\nb\n",
        "b\na\n",
        "a\n\nb\n",
        "",
        TEXT,
    ]
    root_hashes = dict(
        fingerprint_documents(documents(spark, texts)).drop("tree").collect()
    )
    assert len(set(root_hashes.values())) == len(set(texts))
    assert root_hashes[0] == root_hashes[8]


def test_inserting_paragraph_preserves_other_section_hashes(spark):
    trees_df = fingerprint_documents(documents(spark, [TEXT, EXTENDED_TEXT]))
    section_hashes = dict(trees_df.select("doc_id", "tree.children.hash").collect())
    before = set(section_hashes[0])
    after = set(section_hashes[1])
    assert len(before) > 4 and len(before - after) <= 1


def test_similarity_is_fraction_of_shared_text(spark):
    rows = [(0, TEXT, TEXT), (1, TEXT, EXTENDED_TEXT), (2, TEXT, generate_text(2, 99))]
    rows += [(3, None, ""), (4, "", "x")]
    result = compare_versions(
        make_df(spark, "doc_id long, text string, new string", rows), "new"
    )
    similarity = 2 * len(TEXT) / (len(TEXT) + len(EXTENDED_TEXT))
    assert_rows(
        result.select("doc_id", "near_new"),
        list(enumerate([1.0, similarity, 0.0, 1.0, 0.0])),
    )


def test_tree_diff_locates_edits(spark):
    reworded = EXTENDED_TEXT.replace("later", "afterwards")
    rows = [
        (0, TEXT, TEXT),
        (1, TEXT, EXTENDED_TEXT),
        (1, TEXT, EXTENDED_TEXT),
        (None, EXTENDED_TEXT, reworded),
    ]
    rows += [(3, INSERTED_PARAGRAPH, INSERTED_PARAGRAPH * 2), (4, "😀", None)]
    pairs_df = make_df(spark, "doc_id long, before string, after string", rows)
    trees_df = pairs_df.withColumns(
        {column: merkle_tree(col(column)) for column in ("before", "after")}
    )
    end = INSERT_OFFSET + len(INSERTED_PARAGRAPH)
    assert_rows(
        locate_edits(trees_df),
        [
            (1, "added", INSERT_OFFSET, end),
            (None, "removed", INSERT_OFFSET, end),
            (None, "added", INSERT_OFFSET, end + 5),
            (3, "added", len(INSERTED_PARAGRAPH), 2 * len(INSERTED_PARAGRAPH)),
            (4, "removed", 0, 1),
        ],
    )


def test_leaves_fully_cover_edge_case_texts(spark):
    coverage_df = fingerprint_documents(make_edge_case_documents(spark)).select(
        "doc_id", "tree.chars"
    )
    assert_rows(
        coverage_df, [(doc_id, len(text or "")) for doc_id, text, _ in EDGE_CASE_ROWS]
    )
    assert fingerprint_documents(documents(spark, [])).collect() == []
