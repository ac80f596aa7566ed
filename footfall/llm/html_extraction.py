"""Main-text extraction based on the line-block distribution algorithm.

Stripping the markup turns a page into a sequence of mostly blank lines. Text density is the sum of
line lengths over a sliding window. The page is split into segments wherever the density drops to
zero, and segments whose peak density reaches a threshold form the article. A selected segment is
kept in full, including its short lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from footfall.llm.frames import null_to_empty, text_udf
from footfall.llm.html_lines import ELSEWHERE, Line, strip_markup

_MIN_MENU_LINKS = 3


def _layout_lines(lines: list[Line], window: int) -> Iterator[Line]:
    """Normalize lines before computing text density.

    Link lists are blanked out. An ``article`` or ``main`` element is separated from its
    surroundings by a full window of blank lines, and its own blank lines are dropped so that they
    do not split it.
    """
    for region, region_lines in groupby(lines, lambda line: line.region):
        blank = Line("", False, region)
        for is_link_run, run in groupby(region_lines, lambda line: line.is_link):
            run = list(run)
            if is_link_run and len(run) >= _MIN_MENU_LINKS:
                run = [blank] * len(run)
            yield from (line for line in run if line.text or region == ELSEWHERE)
        yield from [blank] * window


def _split_text_regions(
    lines: list[Line], window: int
) -> Iterator[tuple[int, list[Line]]]:
    """Split ``lines`` where the density is zero and yield each segment's peak density and lines."""
    lengths = [
        0 if line.is_link and line.region == ELSEWHERE else len(line.text)
        for line in lines
    ]
    prefix_sums = [0, *accumulate(lengths)]
    densities = [
        prefix_sums[i + window] - prefix_sums[i] for i in range(len(lines) - window)
    ]
    for has_text, indices in groupby(range(len(densities)), lambda i: densities[i] > 0):
        if has_text:
            indices = list(indices)
            start = next(i for i in indices if lengths[i])
            yield max(densities[i] for i in indices), lines[start : indices[-1] + 1]


def extract_article_text(
    html: str, window: int = 3, min_peak_chars: int = 80, min_peak_ratio: float = 0.25
) -> str:
    """Return the article text of a page, with its blocks joined by spaces in page order.

    A segment is kept if its peak density reaches both ``min_peak_chars`` and ``min_peak_ratio``
    times the highest peak, or if it has the highest peak. If the page has an ``article`` or
    ``main`` element with enough text, only the segments inside it are considered.
    """
    segments = list(
        _split_text_regions(list(_layout_lines(strip_markup(html), window)), window)
    )
    if not segments:
        return ""
    region_threshold = min(
        min_peak_chars, min_peak_ratio * max(peak for peak, _ in segments)
    )
    region = max(
        lines[0].region for peak, lines in segments if peak >= region_threshold
    )
    segments = [(peak, lines) for peak, lines in segments if lines[0].region == region]
    max_peak = max(peak for peak, _ in segments)
    threshold = min(max_peak, max(min_peak_chars, min_peak_ratio * max_peak))
    article_lines = (
        line.text for peak, lines in segments if peak >= threshold for line in lines
    )
    return " ".join(filter(None, article_lines))


def extract_main_text(pages: DataFrame, **options) -> DataFrame:
    """Apply :func:`extract_article_text` to each page.

    Returns ``page_id``, ``url``, ``text`` and ``n_chars``. No shuffle is required. Null, empty and
    boilerplate-only pages produce empty text. Malformed markup is parsed on a best-effort basis,
    and long pages are not truncated. Duplicate rows are preserved, ids and URLs may be null, other
    columns are ignored, and empty input returns no rows.
    """

    @text_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_article_text(html.as_py(), **options) for html in html_batch],
            pa.string(),
        )

    extracted_df = pages.select(
        "page_id", "url", extract(null_to_empty("html")).alias("text")
    )
    return extracted_df.withColumn("n_chars", length("text").cast("long"))
