"""Tests for URL filter rules and the fallback character n-gram models, using synthetic URLs."""

import math
from collections import Counter, defaultdict

import pytest

from footfall.llm.queries import URL_RULES
from footfall.llm.url_filter import Rule, apply_rules, classify_urls
from tests.comparing import assert_rows
from tests.llm.corpus import with_conflicting_columns
from tests.rows import make_df

RULES = [Rule("allow", "good.test"), Rule("block", "bad.test")]
ALLOWED_URLS = [
    f"https://library{n % 7}.good.test/articles/history/{n}" for n in range(120)
]
BLOCKED_URLS = [
    f"http://casino-{n % 5}.bad.test/win-bonus.php?id={n}" for n in range(120)
]
UNMATCHED_URLS = [
    "https://library.other.test/articles/history/5",
    "http://casino.other.test/win-bonus.php",
]


def pages(spark, urls):
    return make_df(spark, "page_id long, url string", list(enumerate(urls)))


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "https://A.Example.NET/en/1?x#y",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://example.net?to=http://org/fr/", "example.net", "", None, None),
        ("x://org/fr/\n", "org", "/fr/\n", "org/fr/", "allow"),
        ("http://É.planet/", "É.planet", "/", None, None),
        ("example.com/de/", "", "", None, None),
        (None, "", "", None, None),
    ]
    result = apply_rules(pages(spark, [case[0] for case in cases]), URL_RULES)
    assert_rows(
        result.drop("url"), [(page_id, *case[1:]) for page_id, case in enumerate(cases)]
    )


def log_likelihood(url, examples, order):
    def extract_ngrams(text):
        padded = "\x02" * order + text + "\x03"
        return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]

    next_char_counts = defaultdict(Counter)
    for context, character in (
        ngram for example in examples for ngram in extract_ngrams(example)
    ):
        for start in range(order + 1):
            next_char_counts[context[start:]][character] += 1
    total = 0.0
    for context, character in extract_ngrams(url):
        prob = 1 / 256
        for counts in filter(
            None, (next_char_counts[context[start:]] for start in range(order, -1, -1))
        ):
            prob = (counts[character] + len(counts) * prob) / (
                counts.total() + len(counts)
            )
        total += math.log(prob)
    return total / (len(url) + 1)


def test_scores_match_reference_smoothed_ngram_model(spark):
    test_urls = [*UNMATCHED_URLS, "", "😀\né"]
    classified_df = classify_urls(
        pages(spark, test_urls + ALLOWED_URLS + BLOCKED_URLS + BLOCKED_URLS),
        RULES,
        order=3,
        held_out_share=0,
    )
    expected = [
        log_likelihood(url, ALLOWED_URLS, 3) - log_likelihood(url, BLOCKED_URLS, 3)
        for url in test_urls
    ]
    assert [row.score for row in sorted(classified_df.collect())[:4]] == pytest.approx(
        expected, abs=1e-8
    )


def test_model_classifies_unmatched_urls_and_edge_case_rows(spark):
    edge_cases = [
        (None, None),
        (None, None),
        (-1, "http://casino.other.test/" + "win-bonus" * 20_000),
    ]
    rows = [*enumerate(UNMATCHED_URLS + ALLOWED_URLS + BLOCKED_URLS), *edge_cases]
    rows = with_conflicting_columns(make_df(spark, "page_id long, url string", rows))
    classified_rows = classify_urls(rows, RULES).collect()
    by_id = {row.page_id: row for row in classified_rows}
    assert len(classified_rows) == 245 and {row.verdict for row in classified_rows} == {
        "allow",
        "block",
    }
    assert [by_id[page_id].verdict for page_id in (0, 1, -1)] == [
        "allow",
        "block",
        "block",
    ]
    assert by_id[0].p_allow > 0.99 and by_id[1].p_allow < 0.01


def test_only_rules_block_when_a_training_class_is_missing(spark):
    classified_df = classify_urls(
        pages(spark, [BLOCKED_URLS[0], UNMATCHED_URLS[1]]), RULES
    )
    assert_rows(
        classified_df.select("page_id", "verdict"), [(0, "block"), (1, "allow")]
    )
    assert classify_urls(pages(spark, []), []).collect() == []
