"""Tests for decontamination against a brute-force reference implementation."""

import random
import re

from footfall.definitions import load_sql_definition
from footfall.llm.decontamination import decontaminate, find_contamination
from footfall.llm.queries import benchmark_overlap
from tests.comparing import assert_matches_sql, assert_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.rows import make_df


def benchmark(spark, items):
    return with_conflicting_columns(make_df(spark, "item_id long, text string", items))


def split_words(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(text, items):
    words = split_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, split_words(item_text)) for item_id, item_text in items
    ):
        n = min(len(item_words), 13)
        ngrams = [
            item_words[i : i + n] for i in range(len(item_words) - n + 1) if item_words
        ]
        for i in range(len(words)):
            if words[i : i + n] in ngrams:
                matched_positions.update(range(i, i + n))
                matched_ids.update([] if item_id is None else [str(item_id)])
    return (
        len(words),
        sorted(matched_ids),
        len(matched_positions),
        bool(matched_positions) and 20 * len(matched_positions) >= len(words),
    )


def test_contamination_matches_brute_force_on_small_vocabulary(spark):
    rng = random.Random(5)

    def random_text(length):
        return "".join(
            rng.choices(["a ", "A, ", "b\0", "é_", "É "], [9, 9, 18, 1, 1], k=length)
        )

    items = [
        (item_id, random_text(size))
        for item_id, size in enumerate([9, 12, 13, 14, 40, 90] * 2)
    ]
    items += [
        (20, "É É"),
        (21, "é a é"),
        (22, "only"),
        (23, "?!"),
        (24, None),
        (None, "b É b b"),
    ]
    items += [items[4], (25, items[4][1])]
    texts = [random_text(rng.randrange(150)) for _ in range(200)]
    texts += ["Only", "only" + " x" * 19, "only" + " x" * 20, items[5][1], "a b"]
    result = find_contamination(documents(spark, texts), benchmark(spark, items))
    expected = [
        (doc_id, *brute_force_contamination(text, items))
        for doc_id, text in enumerate(texts)
    ]
    assert_rows(result.drop("key", "spans"), expected)


def test_partial_containment_matches_item_with_one_changed_word(spark):
    item_words = generate_text(1, 30).split()
    one_edit, two_edits = (
        [*item_words[:9], "x", *item_words[10:20], word, *item_words[21:]]
        for word in (item_words[20], "y")
    )
    docs = documents(spark, ["so " + " ".join(one_edit), " ".join(two_edits)])
    benchmark_df = benchmark(spark, [(1, " ".join(item_words))])
    result = find_contamination(docs, benchmark_df, window_words=None, containment=0.8)
    assert_rows(
        result.select("doc_id", "spans"), [(0, [{"start": 1, "end": 31}]), (1, [])]
    )


def test_query_matches_sql_definition(spark, small_shop):
    result = benchmark_overlap(spark, small_shop)
    assert_matches_sql(result, small_shop, load_sql_definition("benchmark_overlap"))


def test_preserves_uncontaminated_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    items = [
        (1, generate_text(7, 30)),
        (2, generate_text(8, 30)),
        (3, EDGE_CASE_ROWS[-1][1][-200:]),
    ]
    clean_df = decontaminate(docs, benchmark(spark, items))
    assert clean_df.columns == docs.columns
    expected = [
        (*row, "kept") for row in EDGE_CASE_ROWS if row[1] not in dict(items).values()
    ]
    assert_rows(clean_df.select("doc_id", "text", "source", "_key"), expected)


def test_empty_tables(spark):
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(1, "a")])).collect()
        == []
    )
    assert decontaminate(documents(spark, ["a"]), benchmark(spark, [])).count() == 1
