"""Exact token counts for documents of any length, using overlapping chunks.

A long text is split into overlapping chunks, which are encoded in separate tasks. Tokenization can
be wrong near a chunk's edges, but further in it matches that of the full text. Adjacent chunks are
merged at an *anchor*: a token boundary that both have at the same offset, followed by identical
tokens up to the next boundary, all far enough from the edges to be unaffected. The left chunk is
correct up to the anchor and the tokenizer restarts there, so the right chunk is correct from the
anchor onward. If any overlap has no anchor, the document is retried with wider overlaps until, in
the worst case, it is a single chunk.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_position,
    array_repeat,
    col,
    count,
    every,
    explode,
    get,
    lead,
    length,
    lit,
    octet_length,
    posexplode_outer,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from footfall.llm.encoders import Boundaries, Encoder, broadcast_encoder
from footfall.llm.frames import join_by_row_key, null_to_empty, row_key, text_udf
from footfall.operators.frames import shuffle_partitions, union_all
from footfall.workspace import materialize

_WIDENING_FACTOR = 8
_ANCHORS_SCHEMA = "array<struct<anchor:string, tokens_before:long>>"
_ENCODED_CHUNK_SCHEMA = (
    f"struct<n_tokens:long, head:{_ANCHORS_SCHEMA}, tail:{_ANCHORS_SCHEMA}>"
)


def _find_anchors(
    ids: list[int], boundaries: Boundaries, start: int, width: int, margin: int
) -> list:
    """Return the anchors in the overlap at ``start``, keyed by relative offset and token IDs."""
    interior = [
        pair for pair in boundaries if start + margin < pair[1] < start + width - margin
    ]
    return [
        (f"{offset - start} {ids[token_index:next_index]}", token_index)
        for (token_index, offset), (next_index, _) in pairwise(interior)
    ]


def _encode_chunk(encoder: Encoder, chunk: str, stride: int, overlap: int) -> tuple:
    """Return a chunk's token count and the anchors in its head and tail overlaps.

    Merging does not need offsets for the text between the overlaps. When that section can be split
    off at spaces, its tokens are only counted.
    """
    head_end = chunk.find(" ", overlap, stride)
    tail_start = chunk.rfind(" ", overlap, stride)
    if head_end < 0 or not encoder.drops_spaces:
        ids, boundaries = encoder.tokens(chunk)
        anchors = (
            _find_anchors(ids, boundaries, i, overlap, encoder.reach)
            for i in (0, stride)
        )
        return len(ids), *anchors
    head_ids, head_boundaries = encoder.tokens(chunk[:head_end])
    tail_ids, tail_boundaries = encoder.tokens(chunk[tail_start:])
    n_before_tail = len(head_ids) + encoder.count(chunk[head_end:tail_start])
    head = _find_anchors(head_ids, head_boundaries, 0, overlap, encoder.reach)
    tail = _find_anchors(
        tail_ids, tail_boundaries, stride - tail_start, overlap, encoder.reach
    )
    return (
        n_before_tail + len(tail_ids),
        head,
        [(key, n_before_tail + i) for key, i in tail],
    )


def _count_single_chunk(
    texts: DataFrame, load_encoder: Callable[[], Encoder]
) -> DataFrame:
    """Count tokens in single-chunk texts, which need no merging and therefore no offsets."""

    @text_udf("long")
    def count_chunk_tokens(chunks: pa.Array) -> pa.Array:
        encoder = load_encoder()
        return pa.array([encoder.count(chunk.as_py()) for chunk in chunks], pa.int64())

    return texts.select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        count_chunk_tokens("text").alias("n_tokens"),
        lit(1).cast("long").alias("n_chunks"),
    )


def _count_multi_chunk(
    texts: DataFrame, load_encoder: Callable[[], Encoder], stride: int, overlap: int
) -> DataFrame:
    """Count bytes, tokens and chunks for each distinct row.

    ``repeats`` is how often the row occurs, and ``aligned`` is true if every overlap has an anchor.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(_ENCODED_CHUNK_SCHEMA))
    chunk_len = stride + overlap

    @text_udf("array<string>")
    def split_text(documents: pa.Array) -> pa.Array:
        chunks = [
            [
                text[i : i + chunk_len]
                for i in range(0, max(len(text) - overlap, 1), stride)
            ]
            for text in documents.to_pylist()
        ]
        return pa.array(chunks, pa.list_(pa.string()))

    @text_udf(_ENCODED_CHUNK_SCHEMA)
    def encode_chunks(chunks: pa.Array) -> pa.Array:
        encoder = load_encoder()
        rows = [
            _encode_chunk(encoder, chunk.as_py(), stride, overlap) for chunk in chunks
        ]
        return pa.array(rows, arrow_type)

    def tokens_before_anchor(anchors_col: str):
        anchor = get(array_intersect("tail.anchor", "next_head.anchor"), 0)
        position = array_position(col(anchors_col)["anchor"], anchor).cast("int")
        return get(anchors_col, position - 1)["tokens_before"]

    overlap_tokens = when(col("next_head").isNull(), 0).otherwise(
        col("n_tokens")
        - tokens_before_anchor("tail")
        + tokens_before_anchor("next_head")
    )
    return (
        texts.select(
            row_key().alias("key"), octet_length("text").alias("n_bytes"), "text"
        )
        .select(
            "key",
            "n_bytes",
            posexplode_outer(split_text("text")).alias("index", "chunk"),
        )
        .repartition(shuffle_partitions(texts.sparkSession), "key", "index")
        .groupBy("key", "index", "n_bytes", "chunk")
        .agg(count("*").cast("int").alias("repeats"))
        .withColumn("encoded", encode_chunks("chunk"))
        .select("key", "index", "n_bytes", "repeats", "encoded.*")
        .withColumn(
            "next_head", lead("head").over(Window.partitionBy("key").orderBy("index"))
        )
        .withColumn("counted_twice", overlap_tokens)
        .groupBy("key", col("n_bytes").cast("long").alias("n_bytes"), "repeats")
        .agg(
            F.sum(col("n_tokens") - col("counted_twice")).alias("n_tokens"),
            count("*").alias("n_chunks"),
            every(col("counted_twice").isNotNull()).alias("aligned"),
        )
    )


def count_tokens(
    documents: DataFrame, tokenizer_path: str, stride: int = 16_384, overlap: int = 128
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``n_chunks`` for each input row.

    ``tokenizer_path`` is a ``tokenizers`` ``.json`` or a ``sentencepiece`` ``.model`` file. The
    count matches the library's for the full text, excluding BOS, EOS and padding tokens. Chunks
    start every ``stride`` characters and overlap by ``overlap``; neither affects the token count.

    Null text is treated as empty and has no tokens. Duplicate rows get equal counts, and IDs may be
    null or duplicated. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < overlap <= stride:
        raise ValueError("overlap must be above 0 and at most the stride")
    load_encoder = broadcast_encoder(documents.sparkSession, tokenizer_path)
    texts = documents.select("doc_id", null_to_empty().alias("text"))
    is_single_chunk = length("text") <= stride + overlap
    count_dfs = [_count_single_chunk(texts.where(is_single_chunk), load_encoder)]
    pending = long_texts = texts.where(~is_single_chunk)
    while True:
        merged_counts = materialize(
            _count_multi_chunk(pending, load_encoder, stride, overlap)
        )
        count_dfs.append(
            merged_counts.where("aligned")
            .withColumn("doc_id", explode(array_repeat("key.doc_id", "repeats")))
            .select(*count_dfs[0].columns)
        )
        unaligned = merged_counts.where(~col("aligned"))
        if unaligned.isEmpty():
            return union_all(count_dfs)
        pending = join_by_row_key(long_texts, unaligned, "left_semi")
        overlap *= _WIDENING_FACTOR
        stride = max(stride, 2 * overlap)
