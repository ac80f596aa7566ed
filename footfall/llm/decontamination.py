"""Benchmark decontamination using a set similarity join with prefix filtering.

Each benchmark item is split into sliding windows, each represented by its word shingles. A passage
that contains ``need`` of a window's ``n`` shingles must contain one of its ``n - need + 1`` rarest,
so only that prefix is joined to the corpus. Each match determines the window's start offset and is
dropped if the window would not fit in the document. The few remaining candidates are verified
against their windows word by word.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_mod,
    xxhash64,
)

from footfall.llm.frames import (
    ascii_lower,
    broadcast_if_small,
    slice_array,
    join_by_row_key,
    null_to_empty,
    row_key,
)
from footfall.operators.joins import join_dimension
from footfall.workspace import ScratchSpace, materialize

SHINGLE_WORDS = 5
# Benchmark shingle hashes take 8 bytes each. Above this count, fall back to a shuffle join.
MAX_BROADCAST_SHINGLES = 5_000_000

_SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)


def _tokenize() -> Column:
    return array_remove(
        split(ascii_lower(null_to_empty(), _SEPARATORS), " "), ""
    ).alias("words")


def _shingle_hashes(width: int) -> Column:
    """Hash the ``width``-word shingle starting at each word. Trailing shingles are shorter."""

    def hash_shingle(word: Column, index: Column) -> Column:
        return xxhash64(
            word, *(get("words", index + offset) for offset in range(1, width))
        )

    return transform("words", hash_shingle)


def _build_benchmark_windows(
    benchmark: DataFrame, window_words: int | None, containment: Fraction
) -> DataFrame:
    """Return each distinct window with its item ids, shingles and required match count."""
    items = benchmark.select(col("item_id").cast("string"), _tokenize())
    n_words = size("words")
    window_size = least(n_words, lit(window_words))
    windows = transform(
        sequence(lit(0), n_words - window_size),
        lambda start: slice_array(col("words"), start, start + window_size),
    )
    n_shingles = greatest(n_words - SHINGLE_WORDS + 1, lit(1))
    min_matches = ceil(
        n_shingles.cast("long") * containment.numerator / containment.denominator
    )
    return (
        items.where(n_words > 0)
        .select("item_id", explode(windows).alias("words"))
        .groupBy("words")
        .agg(collect_set("item_id").alias("item_ids"))
        .withColumns(
            {
                "window": struct(
                    xxhash64("words").alias("hash"), n_words.alias("length")
                ),
                "shingles": F.slice(_shingle_hashes(SHINGLE_WORDS), 1, n_shingles),
                "need": min_matches.cast("int"),
            }
        )
    )


def _build_postings(
    documents: DataFrame, windows: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return a row for each occurrence of a benchmark shingle in the corpus.

    Each document's first row is always kept, even without a match, and is flagged by ``opens``.
    """
    benchmark_shingles = scratch.table(
        windows.select(explode("shingles").alias("shingle")).distinct()
    )
    widths = windows.select(least("window.length", lit(SHINGLE_WORDS))).distinct()
    widths = sorted(width for (width,) in widths.collect()) or [SHINGLE_WORDS]
    shingles = posexplode_outer(concat(*map(_shingle_hashes, widths))).alias(
        "index", "found"
    )
    is_first_row = coalesce("index", lit(0)) == 0
    return (
        documents.select(row_key().alias("key"), _tokenize())
        .withColumn("n_words", size("words"))
        .select("key", "n_words", shingles)
        .join(
            broadcast_if_small(benchmark_shingles, MAX_BROADCAST_SHINGLES),
            expr("found = shingle"),
            "left",
        )
        .where(is_first_row | col("shingle").isNotNull())
        .select(
            *("key", "n_words", "shingle"),
            try_mod("index", "n_words").alias("position"),
            is_first_row.alias("opens"),
        )
    )


def _select_prefix_shingles(windows: DataFrame, postings: DataFrame) -> DataFrame:
    """Return each window's prefix shingles (the rarest in the corpus) and their window offsets."""
    frequencies = postings.groupBy("shingle").count()
    shingles = windows.select(
        "words", "window", "need", posexplode("shingles").alias("offset", "shingle")
    )
    sort_key = struct(coalesce("count", lit(0)).alias("count"), "offset", "shingle")
    prefix = F.slice("ordered", 1, size("ordered") - col("need") + 1)
    return (
        join_dimension(shingles, frequencies, "shingle", "left")
        .groupBy("words", "window", "need")
        .agg(sort_array(collect_list(sort_key)).alias("ordered"))
        .select("window", inline(prefix))
        .where(col("count") > 0)
        .drop("count")
    )


def _find_candidates(postings: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Collect each document's in-bounds candidate windows and start offsets as ``places``."""
    start = col("position") - col("offset")
    return (
        postings.join(broadcast_if_small(prefixes), "shingle")
        .where((start >= 0) & (start + col("window.length") <= col("n_words")))
        .groupBy("key")
        .agg(collect_set(struct(start.alias("start"), "window")).alias("places"))
    )


def _verify_candidates(
    documents: DataFrame, candidates: DataFrame, windows: DataFrame
) -> DataFrame:
    """Return ``key``, ``start``, ``end`` and ``item_ids`` of candidates that match their window."""

    def add_passage(candidate: Column) -> Column:
        end = candidate["start"] + candidate["window"]["length"]
        words = slice_array(col("words"), candidate["start"], end)
        return candidate.withField("end", end).withField("passage", words)

    def shingle_matches(_shingle: Column, offset: Column) -> Column:
        passage_shingle, window_shingle = (
            slice_array(col(name), offset, offset + SHINGLE_WORDS)
            for name in ("passage", "words")
        )
        return passage_shingle == window_shingle

    candidate_docs = join_by_row_key(
        documents.select("doc_id", "text"), candidates, "left_semi"
    )
    meets_containment = size(F.filter("shingles", shingle_matches)) >= col("need")
    return (
        candidate_docs.select(row_key().alias("key"), "text")
        .dropDuplicates(["key"])
        .join(candidates, "key")
        .select("key", "places", _tokenize())
        .select("key", inline(transform("places", add_passage)))
        .join(windows, "window")
        .where((col("passage") == col("words")) | meets_containment)
        .select("key", "start", "end", "item_ids")
    )


def _count_covered_words(spans: Column) -> Column:
    """Count the words in the union of ``spans``, which must be sorted."""

    def merge_span(acc: Column, span: Column) -> Column:
        end = greatest(acc["end"], span["end"])
        n_added = end - greatest(acc["end"], span["start"])
        return struct((acc["words"] + n_added).alias("words"), end.alias("end"))

    initial = struct(lit(0).alias("words"), lit(0).alias("end"))
    return aggregate(spans, initial, merge_span)["words"].cast("long")


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int | None = 13,
    containment: float = 1.0,
    max_hit_share: float = 0.05,
) -> DataFrame:
    """Report the benchmark overlap of each input row.

    Returns ``key``, ``doc_id``, ``n_words``, ``spans``, ``item_ids``, ``n_hit`` and
    ``contaminated``, which is true if there are matched words and they make up at least
    ``max_hit_share`` of the document.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A window is
    ``window_words`` consecutive words of an item, or the whole item if it is shorter or
    ``window_words`` is None. A passage matches a window if at least the fraction ``containment`` of
    the window's shingles appear at the same offsets. ``spans`` lists the matches as word offsets,
    and ``n_hit`` counts the words they cover.

    Null and empty texts have no words, and long texts are not truncated. Duplicate documents get
    identical results, and duplicate items count once. An item with a null id still matches but is
    omitted from ``item_ids``. Other columns are ignored. An empty corpus returns no rows, and an
    empty benchmark flags no documents.
    """
    if not 0 < containment <= 1:
        raise ValueError("containment must be above 0 and at most 1")
    with ScratchSpace() as scratch:
        windows = scratch.table(
            _build_benchmark_windows(
                benchmark, window_words, Fraction(containment).limit_denominator()
            )
        )
        scan_results = materialize(_build_postings(documents, windows, scratch))
        postings = scan_results.where(col("shingle").isNotNull())
        prefixes = scratch.table(_select_prefix_shingles(windows, postings))
        candidates = scratch.table(_find_candidates(postings, prefixes))
        item_ids = array_distinct(flatten(collect_set("item_ids")))
        hits = materialize(
            _verify_candidates(documents, candidates, windows)
            .groupBy("key")
            .agg(
                sort_array(collect_set(struct("start", "end"))).alias("spans"),
                sort_array(item_ids).alias("item_ids"),
            )
        )
    limit = Fraction(max_hit_share).limit_denominator()
    reaches_limit = col("n_hit") * limit.denominator >= col("n_words") * limit.numerator
    return (
        scan_results.where("opens")
        .join(hits, "key", "left")
        .select(
            "key",
            "key.doc_id",
            col("n_words").cast("long"),
            *(coalesce(name, array()).alias(name) for name in ("spans", "item_ids")),
        )
        .withColumn("n_hit", _count_covered_words(col("spans")))
        .withColumn("contaminated", (col("n_hit") > 0) & reaches_limit)
    )


def decontaminate(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination` and return the rest unchanged."""
    report = find_contamination(documents, benchmark, **options)
    contaminated_keys = materialize(
        report.where("contaminated").select("key").distinct()
    )
    return join_by_row_key(documents, contaminated_keys, "left_anti")
