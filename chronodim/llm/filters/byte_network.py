"""A small convolutional network over the UTF-8 bytes of a text, in NumPy.

Each text is split into overlapping chunks that cover all of it. Each chunk passes through a byte
embedding, a 1D convolution, global max pooling and a dense hidden layer. The hidden activations
are averaged over the chunks, and a linear output layer with a sigmoid gives one probability.
"""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from chronodim.llm.batches import offsets_from_counts, byte_view, group_positions
from chronodim.llm.learning import logit, sigmoid

CHUNK_BYTES, FILTER_BYTES = 192, 5
EMBEDDING, FILTERS, HIDDEN = 8, 24, 16
# Chunks overlap so that every window of FILTER_BYTES bytes is fully contained in a chunk.
STRIDE = CHUNK_BYTES - FILTER_BYTES + 1
# Pads a short text to one full chunk. This byte never occurs in valid UTF-8.
PADDING = 0xFF

_CHUNKS_PER_PRODUCT = 32
_BATCH_TEXTS, _LEARNING_RATE = 32, 0.01


@dataclass(frozen=True)
class Chunks:
    """A matrix with one chunk per row, and the number of consecutive rows for each text."""

    content: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, max_chunks: int | None = None) -> Self:
        """Split each non-null text into evenly spaced chunks, at most ``max_chunks`` if given."""
        data, offsets = byte_view(texts)
        lengths = np.diff(offsets)
        last_start = np.maximum(lengths - CHUNK_BYTES, 0)
        counts = -(-last_start // STRIDE) + 1
        if max_chunks:
            counts = np.minimum(counts, max_chunks)
        text_idx, chunk_idx = group_positions(counts)
        starts = (
            offsets[text_idx]
            + chunk_idx * last_start[text_idx] // np.maximum(counts - 1, 1)[text_idx]
        )
        padded = np.append(data, np.full(CHUNK_BYTES, PADDING, np.uint8))
        chunks = sliding_window_view(padded, CHUNK_BYTES)[starts]
        chunks[np.arange(CHUNK_BYTES) >= lengths[text_idx, None]] = PADDING
        return cls(chunks, counts)

    def take(self, indices: np.ndarray) -> Self:
        text_idx, chunk_idx = group_positions(self.counts[indices])
        rows = offsets_from_counts(self.counts)[indices][text_idx] + chunk_idx
        return type(self)(self.content[rows], self.counts[indices])

    def mean_per_text(self, values: np.ndarray) -> np.ndarray:
        sums = np.add.reduceat(
            values, offsets_from_counts(self.counts)[:-1], dtype=np.float64
        )
        return sums / self.counts[:, None]


class ByteNetwork(NamedTuple):
    """The network's weights, a few thousand parameters in total."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    mixer: np.ndarray
    mixer_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def train(
        cls, chunks: Chunks, labels: np.ndarray, steps: int, seed: int = 0
    ) -> Self:
        """Train with Adam on cross-entropy loss. If a class is missing, predict the base rate."""
        rng = np.random.default_rng(seed)
        network = cls._untrained(rng, (labels.sum() + 1) / (len(labels) + 2))
        if len(np.unique(labels)) < 2:
            return network
        network.filter_bias[:] = -network._pooled(chunks.content[:512]).mean(axis=0)
        first_moments = [np.zeros_like(weights) for weights in network]
        second_moments = [np.zeros_like(weights) for weights in network]
        for step in range(1, steps + 1):
            batch_idx = rng.integers(len(labels), size=_BATCH_TEXTS)
            gradients = network.gradients(chunks.take(batch_idx), labels[batch_idx])
            learning_rate = _LEARNING_RATE * min(1, 2 * (1 - (step - 1) / steps))
            for weights, gradient, m, v in zip(
                network, gradients, first_moments, second_moments
            ):
                m += 0.1 * (gradient - m)
                v += 0.01 * (gradient**2 - v)
                scale = np.sqrt(v / (1 - 0.99**step)) + 1e-6
                weights -= learning_rate * m / (1 - 0.9**step) / scale
        return network

    @classmethod
    def _untrained(cls, rng: np.random.Generator, base_rate: float) -> Self:
        fan_in = FILTER_BYTES * EMBEDDING
        weights = (
            rng.normal(0, 0.5, (256, EMBEDDING)),
            rng.normal(0, fan_in**-0.5, (fan_in, FILTERS)),
            np.zeros(FILTERS),
            rng.normal(0, FILTERS**-0.5, (FILTERS, HIDDEN)),
            np.zeros(HIDDEN),
            np.zeros(HIDDEN),
            np.array([logit(base_rate)]),
        )
        return cls(*(w.astype(np.float32) for w in weights))

    def probabilities(self, chunks: Chunks) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        hidden = self._hidden(self._pooled(chunks.content))
        return sigmoid(chunks.mean_per_text(hidden) @ self.output + self.output_bias)

    def gradients(self, chunks: Chunks, labels: np.ndarray) -> Self:
        """Compute the mean cross-entropy gradient. Only each filter's argmax window contributes."""
        feature_maps = self._responses(chunks.content)
        pooled = feature_maps.max(axis=0) + self.filter_bias
        hidden = self._hidden(pooled)
        mean_hidden = chunks.mean_per_text(hidden)

        grad_logit = (
            sigmoid(mean_hidden @ self.output + self.output_bias) - labels
        ) / len(labels)
        grad_chunk = np.repeat(grad_logit / chunks.counts, chunks.counts)
        grad_hidden = np.outer(grad_chunk, self.output) * (hidden > 0)
        grad_pooled = (grad_hidden @ self.mixer.T).astype(pooled.dtype)

        windows = sliding_window_view(chunks.content, FILTER_BYTES, axis=1)
        argmax_windows = windows[
            np.arange(len(pooled))[:, None], feature_maps.argmax(axis=0)
        ]
        embedded = self.embedding[argmax_windows].reshape(*pooled.shape, -1)
        grad_embedded = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, EMBEDDING
        )
        return type(self)(
            embedding=np.column_stack(
                [
                    np.bincount(argmax_windows.ravel(), grad, 256)
                    for grad in grad_embedded.T
                ]
            ),
            filters=np.einsum("cfi,cf->if", embedded, grad_pooled),
            filter_bias=grad_pooled.sum(axis=0),
            mixer=pooled.T @ grad_hidden,
            mixer_bias=grad_hidden.sum(axis=0),
            output=mean_hidden.T @ grad_logit,
            output_bias=grad_logit.sum(keepdims=True),
        )

    def _responses(self, content: np.ndarray) -> np.ndarray:
        """Return the convolution output, indexed by position, chunk and filter."""
        windows = sliding_window_view(content.T, FILTER_BYTES, axis=0)
        embedded = self.embedding.take(windows, axis=0, mode="clip")
        feature_maps = embedded.reshape(-1, FILTER_BYTES * EMBEDDING) @ self.filters
        return feature_maps.reshape(STRIDE, len(content), FILTERS)

    def _pooled(self, content: np.ndarray) -> np.ndarray:
        batches = np.split(
            content, range(_CHUNKS_PER_PRODUCT, len(content), _CHUNKS_PER_PRODUCT)
        )
        return (
            np.vstack([self._responses(batch).max(axis=0) for batch in batches])
            + self.filter_bias
        )

    def _hidden(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled @ self.mixer + self.mixer_bias, 0)
