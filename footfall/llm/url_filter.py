"""URL filtering using the likelihood ratio of two character-level language models.

A small rule set labels some URLs as allowed or blocked. One Markov model is trained per label, with
its orders interpolated by Witten-Bell smoothing so that frequent contexts carry more weight. A
URL's score is the per-character difference between the two log-likelihoods. Held-out labelled URLs
calibrate the scores into probabilities, which are used to classify URLs that match no rule.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    exp,
    explode,
    left,
    lit,
    log,
    regexp_extract,
    regexp_extract_all,
    right,
    sequence,
    sha2,
    sort_array,
    struct,
    try_divide,
    unhex,
    var_pop,
    when,
)

from footfall.llm.frames import (
    ascii_lower,
    broadcast_if_small,
    null_to_empty,
    uniform_hash,
)
from footfall.operators.joins import join_dimension
from footfall.workspace import ScratchSpace, materialize

ALLOW, BLOCK = VERDICTS = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_BEGIN, _END = "\x02", "\x03"
_UNSEEN_CHAR_PROBABILITY = 1 / 256
_MIN_VARIANCE = 1e-4


class Rule(NamedTuple):
    """An allow or block rule for paths starting with ``path`` on ``host`` and its subdomains."""

    verdict: str
    host: str
    path: str = "/"


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Label each page with its longest matching rule.

    Returns ``page_id``, ``url``, ``host``, ``path``, ``rule`` and ``label``. Ties go to the first
    rule listed. Host and path are empty if the URL does not contain ``://``.
    """
    url = null_to_empty("url")
    host = col("host")
    path = col("path")
    matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("label"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    best_match = coalesce(*matches, lit(None).cast("struct<rule:string, label:string>"))
    return pages.select(
        "page_id",
        url.alias("url"),
        ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    ).withColumns({"rule": best_match["rule"], "label": best_match["label"]})


def _char_ngrams(url: Column, order: int) -> Column:
    """Extract the ``order + 1``-character n-grams of a URL padded with begin and end markers."""
    padded = concat(lit(_BEGIN * order), ascii_lower(url), lit(_END))
    return regexp_extract_all(padded, lit(f"(?s)(?=(.{{{order + 1}}}))."), 1)


def _log_likelihood_ratios(counts: DataFrame, order: int) -> DataFrame:
    """Compute the allow/block log-likelihood ratio of the last character of each ``gram``."""
    lengths = explode(sequence(lit(1), lit(order + 1))).alias("length")
    suffixes = counts.select("*", lengths).withColumn("suffix", right("gram", "length"))
    # Window partitions stay small: a context has at most one row per character of the alphabet.
    context_window = Window.partitionBy(left("suffix", col("length") - 1))
    context_stats = {
        label: struct(
            col(label).alias("seen"),
            F.sum(label).over(context_window).alias("total"),
            count_if(col(label) > 0).over(context_window).alias("kinds"),
        )
        for label in VERDICTS
    }
    suffix_stats = (
        suffixes.groupBy("suffix", "length")
        .agg(*(F.sum(label).alias(label) for label in VERDICTS))
        .withColumns(context_stats)
    )

    def log_probability(label: str) -> Column:
        def interpolate(backoff: Column, stats: Column) -> Column:
            count, total, n_types = (
                stats[label][name] for name in ("seen", "total", "kinds")
            )
            return coalesce(
                try_divide(count + n_types * backoff, total + n_types), backoff
            )

        return log(aggregate("levels", lit(_UNSEEN_CHAR_PROBABILITY), interpolate))

    return (
        join_dimension(suffixes.select("gram", "suffix"), suffix_stats, "suffix")
        .groupBy("gram")
        .agg(sort_array(collect_list(struct("length", *VERDICTS))).alias("levels"))
        .select(
            "gram", (log_probability(ALLOW) - log_probability(BLOCK)).alias("log_ratio")
        )
    )


def _calibrated_log_odds(scores: DataFrame) -> Column:
    """Return the log-odds of ``allow``, assuming equal priors and two equal-variance Gaussians.

    Falls back to the raw score if either label has no held-out URLs, or if the mean allow score
    does not exceed the mean block score. If either label has no URLs at all, the classes cannot be
    separated and the log-odds are 0.
    """
    held_out_score = when(col("held_out"), col("score"))
    df = scores.where(col("label").isNotNull()).groupBy("label")
    df = df.agg(
        avg(held_out_score).alias("mean"), var_pop(held_out_score).alias("variance")
    )
    stats = {row["label"]: row for row in df.collect()}
    if set(stats) != set(VERDICTS):
        return lit(0.0)
    allow_mean = stats[ALLOW]["mean"]
    block_mean = stats[BLOCK]["mean"]
    if allow_mean is None or block_mean is None or allow_mean <= block_mean:
        return col("score")
    variance = max(
        (stats[ALLOW]["variance"] + stats[BLOCK]["variance"]) / 2, _MIN_VARIANCE
    )
    return (col("score") - (allow_mean + block_mean) / 2) * (
        (allow_mean - block_mean) / variance
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    order: int = 4,
    held_out_share: float = 0.2,
    min_probability: float = 0.5,
) -> DataFrame:
    """Classify the URL of each input row as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``score`` and ``p_allow``. A
    matching rule determines the verdict; otherwise it is ``allow`` if ``p_allow`` is at least
    ``min_probability``. The models are n-gram count tables with up to ``order`` characters of
    context, built from all labelled URLs that are not held out.

    Null URLs are treated as empty, and long URLs are not truncated. Duplicate URLs are counted and
    scored once. IDs may be null or duplicated, other columns are ignored, and empty input returns
    no rows.
    """
    labelled = apply_rules(pages, rules).withColumn("url_key", unhex(sha2("url", 256)))
    with ScratchSpace() as scratch:
        urls = scratch.table(labelled.select("url_key", "url", "label").distinct())
        urls = urls.withColumn(
            "held_out", uniform_hash(col("url_key")) < held_out_share
        )
        ngrams = urls.withColumn("gram", explode(_char_ngrams(col("url"), order))).drop(
            "url"
        )
        target = when(~col("held_out"), col("label"))
        counts = ngrams.groupBy("gram").agg(
            *(count_if(target == v).alias(v) for v in VERDICTS)
        )
        log_ratios = scratch.table(_log_likelihood_ratios(scratch.table(counts), order))
        scores = materialize(
            ngrams.join(broadcast_if_small(log_ratios), "gram")
            .groupBy("url_key", "label", "held_out")
            .agg(F.round(avg("log_ratio"), 9).alias("score"))
        )
    p_allow = F.round(1 / (1 + exp(-_calibrated_log_odds(scores))), 9)
    predicted_label = when(p_allow >= min_probability, ALLOW).otherwise(BLOCK)
    return labelled.join(scores.select("url_key", "score"), "url_key").select(
        *("page_id", "host", "path", "rule"),
        coalesce("label", predicted_label).alias("verdict"),
        "score",
        p_allow.alias("p_allow"),
    )
