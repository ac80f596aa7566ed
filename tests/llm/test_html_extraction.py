"""Tests for main-text extraction, using synthetic HTML pages."""

import html
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm.html_extraction import extract_main_text, extract_article_text
from footfall.llm.queries import page_texts
from tests.comparing import assert_rows
from tests.llm.corpus import generate_text, read_parquet_rows, with_conflicting_columns
from tests.rows import make_df

FIRST, SECOND, OTHER = (generate_text(seed, 39) for seed in range(3))
BODY = f"<h1 id=social-life>Title</h1><p>{FIRST}</p><p>Yes.</p><p>{SECOND}<p>End."
ARTICLE = f"Title {FIRST} Yes. {SECOND} End."
FRAGMENTS = "<|>|</|<![|<!--|&#|<p>|</p>|<nav>|<a>|<li>|<main>|<i hidden>|x".split("|")
LINKS = "<ul>" + "<li><a href='/'>A section of the site</a>" * 6 + "</ul>"


@pytest.mark.parametrize(
    "page",
    [
        f"<div><div>Site</div></div><div>{LINKS}</div><div>{BODY}</div><div><div>© Us</div></div>",
        f"<table><tr><td>Hello{LINKS}<td>{BODY}<td>{LINKS}Legal</table>",
        f"<header><h1>Site</h1></header><main>{BODY}</main><div>{OTHER}</div>",
        f"<div class=cookie-notice>{OTHER}</div><div>{BODY}</div><div id=userComments>{OTHER * 9}",
        f"<article>{BODY}<section class=comments><article><p>{OTHER * 9}</article></section>",
        f"<article>{BODY}</article><article><a href=/>Next</a> teaser</article><aside>{OTHER}",
        f"<form><div class='page sidebar-left'>{BODY}</div><footer>{OTHER}</footer></form>",
        f"<article><div><div>{BODY.replace('<p>End', '</div></div><div class=ad>Buy</div><p>End')}",
        f"<title>x</title><script>'</p>{OTHER}'</script><p hidden>x{BODY}<!-- <p>x --><form>Mail",
    ],
)
def test_extracts_full_article_without_boilerplate(page):
    assert extract_article_text(page) == ARTICLE


def test_decodes_entities_and_normalises_whitespace():
    page = "<p> a&amp;b&nbsp;&lt;p&gt;\n\t<b>bo</b>ld<i class=ad>x</i><br>&#x1F600; 1 < 2 </p>"
    assert extract_article_text(page) == "a&b <p> bold 😀 1 < 2"


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_malformed_markup_yields_normalised_whitespace(parts):
    text = extract_article_text("".join(parts))
    assert text == " ".join(text.split())


def test_extracts_articles_from_stored_pages(spark, small_shop):
    def extract_expected_text(page):
        inner_html = re.search("<article>(.*)</article>", page, re.S)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = [
        (row["page_id"], extract_expected_text(row["html"]))
        for row in read_parquet_rows(small_shop, "pages")
    ]
    assert_rows(page_texts(spark, small_shop).select("page_id", "text"), expected)


def test_edge_case_rows_and_empty_table(spark):
    cases = [
        (1, None, None, ""),
        (None, "u", "", ""),
        (2, "u", f"<nav>{LINKS}</nav>", ""),
    ]
    cases += [(3, "u", "é😀", "é😀")] * 2
    cases += [(4, "u", "<p><b>word" * 30_000, " ".join(["word"] * 30_000))]
    cases += [(5, "u", "&#" + "9" * 5000 + ";", "�")]
    pages_df = with_conflicting_columns(
        make_df(spark, "page_id long, url string, html string", cases)
    )
    expected = [(page_id, url, text, len(text)) for page_id, url, _, text in cases]
    assert_rows(extract_main_text(pages_df), expected)
    assert extract_main_text(pages_df.limit(0)).collect() == []


# Synthetic, deliberately malformed markup.
@pytest.mark.parametrize(
    "piece", ["<a ", "<a", '<a href="', "<!--", "<!-- >", "</a ", "<?", "<!["]
)
def test_drops_repeated_unclosed_markup_in_linear_time(piece):
    start_time = time.process_time()
    assert (
        extract_article_text("<p>The article.</p>" + piece * 50_000) == "The article."
    )
    assert time.process_time() - start_time < 5


@pytest.mark.parametrize("piece", ['<a href="/unclosed>', "<!-- unclosed >"])
def test_extraction_resumes_after_unclosed_markup(piece):
    page = f"<article><p>Before {piece}</a>and after.</p><script>hidden()</script></article>"
    assert extract_article_text(page) == "Before and after."
