"""A small convolutional neural network for byte-level text classification.

Bytes are embedded and convolved with learned filters. Each filter is max-pooled over a chunk, a
hidden layer scores the chunk, and the mean score over all chunks gives the text's probability.
Chunks overlap by more than the kernel width, so every receptive field lies fully within at least
one chunk.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

CHUNK_BYTES, CHUNK_OVERLAP = 256, 16

_PAD_TOKEN = 256
_EMBEDDING = 8
_WIDTH = 5
_FILTERS = 32
_HIDDEN = 16
_CHUNK_BATCH_SIZE = 32


class Network(NamedTuple):
    """Model weights, or the gradients with respect to them."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


def split_into_chunks(data: bytes) -> np.ndarray:
    """Split ``data`` into overlapping chunks, one per row. Pad only if shorter than one chunk."""
    tokens = np.full(max(len(data), CHUNK_BYTES), _PAD_TOKEN, np.int16)
    tokens[: len(data)] = np.frombuffer(data, np.uint8)
    last_start = len(tokens) - CHUNK_BYTES
    starts = [*range(0, last_start, CHUNK_BYTES - CHUNK_OVERLAP), last_start]
    return sliding_window_view(tokens, CHUNK_BYTES)[starts]


def _extract_patches(network: Network, chunks: np.ndarray) -> np.ndarray:
    """Return the flattened embedding patch for each chunk and filter position."""
    embedded = network.embedding.take(chunks, axis=0).reshape(len(chunks), -1)
    patches = sliding_window_view(embedded, _WIDTH * _EMBEDDING, axis=1)[
        :, ::_EMBEDDING
    ]
    return np.ascontiguousarray(patches)


def _apply_filters(network: Network, patches: np.ndarray) -> np.ndarray:
    return network.filters @ patches.transpose(0, 2, 1)


def _hidden_activations(network: Network, pooled: np.ndarray) -> np.ndarray:
    return np.tanh(pooled @ network.hidden + network.hidden_bias)


def _sigmoid(logit):
    return (1 + np.tanh(logit / 2)) / 2


def probability(network: Network, chunks: np.ndarray) -> float:
    """Return the predicted probability of label 1 for a text, given its chunks."""
    total = 0.0
    for start in range(0, len(chunks), _CHUNK_BATCH_SIZE):
        patches = _extract_patches(network, chunks[start : start + _CHUNK_BATCH_SIZE])
        pooled = _apply_filters(network, patches).max(axis=2)
        total += float((_hidden_activations(network, pooled) @ network.output).sum())
    return float(_sigmoid(total / len(chunks) + float(network.output_bias[0])))


def compute_gradient(
    network: Network, texts: Sequence[np.ndarray], labels: np.ndarray
) -> Network:
    """Compute the gradient of the mean log loss over a batch of chunked texts."""
    chunk_counts = np.array([len(chunks) for chunks in texts])
    text_indices = np.repeat(np.arange(len(texts)), chunk_counts)
    patches = _extract_patches(network, np.concatenate(texts))
    feature_maps = _apply_filters(network, patches)
    max_indices = feature_maps.argmax(axis=2)
    pooled = feature_maps.max(axis=2)
    hidden = _hidden_activations(network, pooled)
    logits = (
        np.bincount(text_indices, hidden @ network.output) / chunk_counts
        + network.output_bias
    )

    d_score = ((_sigmoid(logits) - labels) / (chunk_counts * len(texts)))[text_indices]
    d_hidden = np.outer(d_score, network.output) * (1 - hidden**2)
    d_pooled = d_hidden @ network.hidden.T
    rows = np.arange(len(max_indices))[:, None]
    d_filters = np.einsum("cf,cfp->fp", d_pooled, patches[rows, max_indices])
    tokens = sliding_window_view(np.concatenate(texts), _WIDTH, axis=1)[
        rows, max_indices
    ].ravel()
    d_patches = (d_pooled[:, :, None] * network.filters).reshape(-1, _EMBEDDING)
    d_embedding = np.stack(
        [np.bincount(tokens, grad, _PAD_TOKEN + 1) for grad in d_patches.T], axis=1
    )
    return Network(
        embedding=d_embedding,
        filters=d_filters,
        hidden=pooled.T @ d_hidden,
        hidden_bias=d_hidden.sum(axis=0),
        output=d_score @ hidden,
        output_bias=d_score.sum(keepdims=True),
    )


def train(
    texts: Sequence[np.ndarray],
    labels: Sequence[int],
    steps: int = 600,
    batch_size: int = 24,
    learning_rate: float = 0.01,
    seed: int = 0,
) -> Network:
    """Train with Adam and linear learning rate decay. With no examples, the model predicts 0.5."""
    rng = np.random.default_rng(seed)

    def init_weights(*shape: int, scale: float) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    network = Network(
        embedding=init_weights(_PAD_TOKEN + 1, _EMBEDDING, scale=0.2),
        filters=init_weights(_FILTERS, _WIDTH * _EMBEDDING, scale=0.15),
        hidden=init_weights(_FILTERS, _HIDDEN, scale=0.15),
        hidden_bias=init_weights(_HIDDEN, scale=0),
        output=init_weights(_HIDDEN, scale=0),
        output_bias=init_weights(1, scale=0),
    )
    labels = np.asarray(labels)
    moments = [(np.zeros_like(weights), np.zeros_like(weights)) for weights in network]
    for step in range(1, steps + 1 if len(texts) else 0):
        batch = rng.integers(len(texts), size=batch_size)
        grads = compute_gradient(
            network, [texts[index] for index in batch], labels[batch]
        )
        lr = (
            learning_rate
            * (1 - step / (steps + 1))
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, grad, (first_moment, second_moment) in zip(
            network, grads, moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            weights -= lr * first_moment / (np.sqrt(second_moment) + 1e-5)
    return network
