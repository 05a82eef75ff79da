"""A small byte-level convolutional network for binary text classification.

Each text is split into overlapping chunks. Filter activations are max-pooled within each chunk,
mean-pooled across chunks and passed through one hidden layer to produce a probability. Every part
of a text therefore contributes, and the result is normalised for text length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from forecourt.llm.batches import (
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    get_utf8_buffers,
)

CHUNK_BYTES = 128
FILTER_BYTES = 4
NUM_FILTERS = 32
HIDDEN_UNITS = 16

# Sentinel bytes that never occur in UTF-8. PADDING pads texts shorter than a chunk. ECHO replaces
# the last byte of any run of ECHO_BYTES that also occurs at most ECHO_REACH bytes earlier.
PADDING, ECHO = 0xFF, 0xFE
ECHO_BYTES, ECHO_REACH = 16, 32

# Sized so that the activations for one batch of chunks fit in the CPU cache.
CHUNK_BATCH_SIZE = 16

TEXT_BATCH_SIZE = 192
CHUNK_SAMPLE_SIZES = (1, 1, 2, 2, 4, 8)
LEARNING_RATE = 0.04
WEIGHT_DECAY = 0.01

# Adam's decay rates (beta1, beta2) for the first and second moment estimates.
MEAN_DECAY, SQUARE_DECAY = 0.9, 0.999


@dataclass(frozen=True)
class ByteCNN:
    """Model weights. ``filters[i, b]`` holds each filter's weight for byte ``b`` at offset ``i``."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def trained(
        cls, texts: pa.Array, labels: np.ndarray, steps: int, seed: int
    ) -> ByteCNN:
        """Train with Adam on cross-entropy loss. With no examples, the model always predicts 0.5.

        Chunks are resampled from the whole text each time it appears in a batch. This forces the
        network to learn features that hold throughout a text rather than memorise a few words.
        """
        rng = np.random.default_rng(seed)
        network = cls._untrained(rng)
        weights = list(vars(network).values())
        first_moments, second_moments = (
            [np.zeros_like(weight) for weight in weights] for _ in range(2)
        )
        chunks, chunk_counts = split_into_chunks(texts)
        chunk_offsets = counts_to_offsets(chunk_counts)
        for step in range(1, steps + 1 if len(texts) else 0):
            batch_indices = rng.integers(len(texts), size=TEXT_BATCH_SIZE)
            sample_sizes = rng.choice(CHUNK_SAMPLE_SIZES, TEXT_BATCH_SIZE)
            text_indices = np.repeat(batch_indices, sample_sizes)
            sampled_chunks = chunks[
                chunk_offsets[text_indices] + rng.integers(chunk_counts[text_indices])
            ]
            grads = network.gradients(
                sampled_chunks, sample_sizes, labels[batch_indices]
            )
            lr = LEARNING_RATE * min(1, 2 * (1 - step / (steps + 1)))
            for weight, grad, m, v in zip(
                weights, grads, first_moments, second_moments
            ):
                m += (1 - MEAN_DECAY) * (grad - m)
                v += (1 - SQUARE_DECAY) * (grad**2 - v)
                denom = np.sqrt(v / (1 - SQUARE_DECAY**step)) + 1e-8
                weight -= lr * (
                    m / (1 - MEAN_DECAY**step) / denom + WEIGHT_DECAY * weight
                )
        return network

    @classmethod
    def _untrained(cls, rng: np.random.Generator) -> ByteCNN:
        def init_weights(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        return cls(
            filters=init_weights(0.1, FILTER_BYTES, 256, NUM_FILTERS),
            hidden=init_weights(NUM_FILTERS**-0.5, NUM_FILTERS, HIDDEN_UNITS),
            hidden_bias=init_weights(0, HIDDEN_UNITS),
            output=init_weights(0, HIDDEN_UNITS),
            output_bias=init_weights(0, 1),
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability of label 1 for each text."""
        chunks, chunk_counts = split_into_chunks(texts)
        max_pooled = [
            activations.max(axis=0)
            for activations in self._responses(_mark_repetitions(chunks))
        ]
        return self._head(_mean_pool(np.concatenate(max_pooled), chunk_counts))[1]

    def gradients(
        self, chunks: np.ndarray, chunk_counts: np.ndarray, labels: np.ndarray
    ) -> list[np.ndarray]:
        """Return each field's mean cross-entropy gradient on :func:`split_into_chunks` output."""
        chunks = _mark_repetitions(chunks)
        max_pooled = []
        max_positions = []
        for activations in self._responses(chunks):
            max_pooled.append(activations.max(axis=0))
            max_positions.append((activations == max_pooled[-1]).argmax(axis=0))
        features = _mean_pool(np.concatenate(max_pooled), chunk_counts)
        hidden, probabilities = self._head(features)

        grad_logits = (probabilities - labels) / len(labels)
        grad_hidden = np.outer(grad_logits, self.output) * (1 - hidden**2)
        grad_pooled = np.repeat(
            grad_hidden @ self.hidden.T / chunk_counts[:, None], chunk_counts, axis=0
        )
        # Max pooling passes the gradient only to the window with each filter's highest activation.
        window_starts = (
            np.concatenate(max_positions)
            + CHUNK_BYTES * np.arange(len(chunks))[:, None]
        )
        grad_filters = np.empty(self.filters.shape)
        for offset, grad_table in enumerate(grad_filters):
            flat_indices = chunks.take(window_starts + offset).astype(
                np.intp
            ) * NUM_FILTERS + np.arange(NUM_FILTERS)
            grad_table.flat = np.bincount(
                flat_indices.ravel(), grad_pooled.ravel(), grad_table.size
            )
        return [
            grad_filters,
            features.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(keepdims=True),
        ]

    def _responses(self, chunks: np.ndarray) -> Iterator[np.ndarray]:
        """Yield convolution activations of shape (position, chunk, filter) per batch of chunks."""
        num_positions = CHUNK_BYTES - FILTER_BYTES + 1
        for start in range(0, len(chunks), CHUNK_BATCH_SIZE):
            byte_ids = np.ascontiguousarray(
                chunks[start : start + CHUNK_BATCH_SIZE].T, np.intp
            )
            activations = self.filters[0].take(byte_ids[:num_positions], axis=0)
            for offset in range(1, FILTER_BYTES):
                activations += self.filters[offset].take(
                    byte_ids[offset : offset + num_positions], axis=0
                )
            yield activations

    def _head(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Unlike matmul, these sums give the same result regardless of batch composition.
        hidden = np.tanh(
            np.einsum("tf,fh->th", features, self.hidden) + self.hidden_bias
        )
        logits = (hidden * self.output).sum(axis=1) + self.output_bias
        return hidden, (1 + np.tanh(logits / 2)) / 2


def split_into_chunks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte matrix with one row per chunk, and each text's chunk count (at least one).

    Chunks overlap so that every convolution window lies fully within a chunk. The last chunk of a
    text is aligned to the end of the text.
    """
    data, offsets = get_utf8_buffers(texts)
    sizes = np.diff(offsets)
    stride = CHUNK_BYTES - FILTER_BYTES + 1
    last_start = np.maximum(sizes - CHUNK_BYTES, 0)
    chunk_counts = 1 + (last_start + stride - 1) // stride
    text_indices = parent_indices(chunk_counts)
    starts = offsets[text_indices] + np.minimum(
        concat_ranges(0, chunk_counts) * stride, last_start[text_indices]
    )
    chunks = sliding_window_view(np.pad(data, (0, CHUNK_BYTES)), CHUNK_BYTES)[starts]
    short_indices = np.flatnonzero(sizes[text_indices] < CHUNK_BYTES)
    is_padding = np.arange(CHUNK_BYTES) >= sizes[text_indices[short_indices], None]
    chunks[short_indices] = np.where(is_padding, PADDING, chunks[short_indices])
    return chunks, chunk_counts


def _mark_repetitions(chunks: np.ndarray) -> np.ndarray:
    """Mark repeated byte sequences with ``ECHO``, as the filters are too narrow to detect them."""
    transposed = np.ascontiguousarray(chunks.T)
    is_repeat = np.zeros(transposed.shape, bool)
    for lag in range(1, ECHO_REACH + 1):
        is_match = transposed[lag:] == transposed[:-lag]
        run_length = 1
        while run_length < ECHO_BYTES:
            is_match = is_match[run_length:] & is_match[:-run_length]
            run_length = 2 * run_length
        is_repeat[-len(is_match) :] |= is_match
    return np.where(is_repeat.T & (chunks != PADDING), ECHO, chunks)


def _mean_pool(features: np.ndarray, chunk_counts: np.ndarray) -> np.ndarray:
    return (
        np.add.reduceat(
            features.astype(np.float64), counts_to_offsets(chunk_counts)[:-1]
        )
        / chunk_counts[:, None]
    )
