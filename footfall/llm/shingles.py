"""Word shingle sets, stored as sorted arrays of 64-bit hashes, and their intersection sizes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

_MAX_BATCH_BYTES = 2**21
_MAX_BATCH_CELLS = 2**22
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word, in order, and the index of the text each word belongs to."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = pc.list_flatten(word_lists).cast(pa.large_binary())
    is_word = pc.greater(pc.binary_length(words), 0)
    encoded = words.filter(is_word).dictionary_encode()
    vocab = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, vocab), np.uint64, len(vocab))
    text_indices = pc.list_parent_indices(word_lists).filter(is_word)
    return hashes[encoded.indices.to_numpy()], text_indices.to_numpy()


def _shingle_batch(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    hashes, text_indices = _hash_words(texts)
    n_words = np.bincount(text_indices, minlength=len(texts))
    # Zero-pad each text so that a short text's only shingle includes no words from the next text.
    padded = np.zeros(len(hashes) + (len(texts) + 1) * shingle_size, np.uint64)
    padded[np.arange(len(hashes)) + text_indices * shingle_size] = hashes
    shingles = np.zeros(len(padded) - shingle_size, np.uint64)
    for offset in range(shingle_size):
        shingles = (
            shingles ^ padded[offset : offset + len(shingles)]
        ) * _ODD_MULTIPLIER
        shingles ^= shingles >> np.uint64(32)
    starts = np.cumsum(n_words + shingle_size) - n_words - shingle_size
    counts = np.maximum(n_words - shingle_size + 1, np.minimum(n_words, 1))
    for start, count in zip(starts.tolist(), counts.tolist()):
        sorted_hashes = np.sort(shingles[start : start + count].view(np.int64))
        is_first = np.ones(count, bool)
        is_first[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
        yield sorted_hashes[is_first]


def shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield the distinct hashed shingles of ``shingle_size`` words for each text.

    A text with fewer words has a single shingle containing all of them. Words are split on ASCII
    whitespace, and only ASCII letters are lowercased.
    """
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    batch_boundaries = np.flatnonzero(np.diff(end_offsets // _MAX_BATCH_BYTES)) + 1
    for start, stop in pairwise([0, *batch_boundaries.tolist(), len(texts)]):
        yield from _shingle_batch(texts[start:stop], shingle_size)


def intersection_sizes(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute the intersection size of every left/right pair of sets by matrix multiplication."""
    sets = [*left, *right]
    values = np.concatenate(sets)
    order = np.argsort(values)
    rows = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])[order]
    columns = np.cumsum(np.diff(values[order], prepend=values[order[0]]) != 0)
    step = max(_MAX_BATCH_CELLS // len(sets), 1)
    counts = np.zeros((len(left), len(right)), np.int64)
    for start, stop in pairwise(
        np.searchsorted(columns, range(0, columns[-1] + step + 1, step))
    ):
        batch_columns = columns[start:stop] - columns[start]
        membership = np.zeros((len(sets), batch_columns[-1] + 1), np.float32)
        membership[rows[start:stop], batch_columns] = 1
        counts += (membership[: len(left)] @ membership[len(left) :].T).astype(np.int64)
    return counts
