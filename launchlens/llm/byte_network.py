"""A small byte-level convolutional neural network for text classification.

Each text is split into overlapping chunks. A chunk's byte embeddings pass through a 1D convolution, global max pooling
and one hidden layer to produce a logit. Chunk logits are averaged per text, so length alone doesn't affect the score.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from launchlens.llm.adam import minimise, sigmoid

CHUNK_BYTES, OVERLAP_BYTES = 256, 16
EMBEDDING_SIZE = 8
FILTER_BYTES = 5
FILTERS = 32
HIDDEN_UNITS = 16
# This byte never occurs in valid UTF-8.
PADDING = b"\xff"

_CHUNKS_PER_BATCH = 256
_TEXTS_PER_STEP = 32
_CHUNKS_PER_TEXT = 2
_LEARNING_RATE = 0.01


def chunk_texts(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return all chunks, one per row, and the chunk count per text. Each text's last chunk is aligned to its end."""
    padded = [text.ljust(CHUNK_BYTES, PADDING) for text in texts]
    sizes = np.array([len(text) for text in padded])
    stride = CHUNK_BYTES - OVERLAP_BYTES
    counts = (sizes - CHUNK_BYTES + stride - 1) // stride + 1
    text_idx = np.repeat(np.arange(len(texts)), counts)
    chunk_idx = np.arange(len(text_idx)) - (np.cumsum(counts) - counts)[text_idx]
    starts = (np.cumsum(sizes) - sizes)[text_idx] + np.minimum(
        chunk_idx * stride, sizes[text_idx] - CHUNK_BYTES
    )
    return (
        sliding_window_view(np.frombuffer(b"".join(padded), np.uint8), CHUNK_BYTES)[
            starts
        ],
        counts,
    )


class ByteNetwork(NamedTuple):
    """Network weights. Activations have chunks on the last axis, so each step is one dense matrix multiplication."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "ByteNetwork":
        """Initialise a network that predicts 0.5 for every text."""
        fan_in = FILTER_BYTES * EMBEDDING_SIZE
        weights = (
            rng.normal(size=(256, EMBEDDING_SIZE)) / 2,
            rng.normal(size=(FILTERS, fan_in)) / np.sqrt(fan_in),
            rng.normal(size=(HIDDEN_UNITS, FILTERS)) / np.sqrt(FILTERS) / 2,
            np.zeros((HIDDEN_UNITS, 1)),
            np.zeros(HIDDEN_UNITS),
            np.zeros(1),
        )
        return cls(*(weight.astype(np.float32) for weight in weights))

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        chunks, counts = chunk_texts(texts)
        logits = np.empty(len(chunks))
        for start in range(0, len(chunks), _CHUNKS_PER_BATCH):
            batch = slice(start, start + _CHUNKS_PER_BATCH)
            logits[batch], _ = self._head(
                reduce(np.maximum, self._responses(self._embedded(chunks[batch])))
            )
        return sigmoid(np.add.reduceat(logits, np.cumsum(counts) - counts) / counts)

    def gradients(self, chunks: np.ndarray, labels: np.ndarray) -> "ByteNetwork":
        """Compute the gradient of the mean log loss. Each label must have the same number of consecutive chunks."""
        embedded = self._embedded(chunks)
        activations = np.stack(list(self._responses(embedded)))
        pooled = activations.max(axis=0)
        logits, hidden_out = self._head(pooled)
        errors = sigmoid(logits.reshape(len(labels), -1).mean(axis=1)) - labels
        d_logits = np.repeat(errors, len(chunks) // len(labels)).astype(
            logits.dtype
        ) / len(chunks)
        d_preactivation = np.outer(self.output, d_logits) * (1 - hidden_out**2)
        d_pooled = self.hidden.T @ d_preactivation

        # Max pooling passes the gradient only to each filter's argmax window. Axes: filter, chunk, window offset.
        positions = (activations == pooled).argmax(axis=0)[:, :, None] + np.arange(
            FILTER_BYTES
        )
        chunk_idx = np.arange(len(chunks))[None, :, None]
        d_filters = np.einsum(
            "fc,fcwe->fwe", d_pooled, embedded[positions, :, chunk_idx]
        ).reshape(self.filters.shape)
        d_windows = np.einsum(
            "fc,fwe->efcw",
            d_pooled,
            self.filters.reshape(FILTERS, FILTER_BYTES, EMBEDDING_SIZE),
        )
        argmax_bytes = chunks[chunk_idx, positions].ravel()
        d_embedding = np.stack(
            [np.bincount(argmax_bytes, grad.ravel(), 256) for grad in d_windows], axis=1
        )
        d_hidden = d_preactivation @ pooled.T, d_preactivation.sum(
            axis=1, keepdims=True
        )
        return ByteNetwork(
            d_embedding,
            d_filters,
            *d_hidden,
            hidden_out @ d_logits,
            d_logits.sum(keepdims=True)
        )

    def _embedded(self, chunks: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(
            self.embedding.take(chunks.T, axis=0).transpose(0, 2, 1)
        )

    def _responses(self, embedded: np.ndarray) -> Iterator[np.ndarray]:
        for offset in range(CHUNK_BYTES - FILTER_BYTES + 1):
            yield self.filters @ embedded[offset : offset + FILTER_BYTES].reshape(
                FILTER_BYTES * EMBEDDING_SIZE, -1
            )

    def _head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden_out = np.tanh(self.hidden @ pooled + self.hidden_bias)
        return self.output @ hidden_out + self.output_bias, hidden_out


def train_network(
    examples: Sequence[np.ndarray], labels: np.ndarray, steps: int, seed: int
) -> ByteNetwork:
    """Train on the chunks of labelled texts, estimating each text's mean logit from a few randomly sampled chunks."""
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(rng)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]

    def compute_gradients() -> ByteNetwork:
        batch_indices = np.concatenate(
            [rng.choice(indices, _TEXTS_PER_STEP // 2) for indices in class_indices]
        )
        chunks = [
            examples[i][rng.integers(len(examples[i]), size=_CHUNKS_PER_TEXT)]
            for i in batch_indices
        ]
        return network.gradients(np.concatenate(chunks), labels[batch_indices])

    if all(map(len, class_indices)):
        minimise(network, compute_gradients, steps, _LEARNING_RATE)
    # Correct for class-balanced sampling by adding the prior log odds to the output bias.
    network.output_bias[:] += np.log(
        (len(class_indices[1]) + 1) / (len(class_indices[0]) + 1)
    )
    return network
