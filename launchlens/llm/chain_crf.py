"""A linear-chain conditional random field (Lafferty et al., 2001) for BIO (begin, inside, outside) tagging.

Each token has a fixed number of features, given as indices into a shared weight table. Sequences are concatenated into
one array, and ``start_mask`` marks the first token of each. A sequence is scored as if padded with OUTSIDE tokens.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from launchlens.llm.adam import minimise

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)

_LEARNING_RATE, _PENALTY = 0.3, 0.1


class ChainCrf(NamedTuple):
    """CRF parameters: per-feature emission weights for BEGIN and INSIDE, and the tag transition matrix."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Return the emission score for each token and tag. The OUTSIDE score is fixed at 0."""
        scores = np.zeros((features.shape[1], 2), self.weights.dtype)
        for feature in features:
            scores += self.weights.take(feature, axis=0)
        return np.column_stack([np.zeros(len(scores), scores.dtype), scores])

    def decode(self, features: np.ndarray, start_mask: np.ndarray) -> np.ndarray:
        """Return the most probable tag sequence.

        If a token's emissions favour OUTSIDE by more than the maximum gain from transitions, it is OUTSIDE on every
        optimal path. These tokens split the chain, so Viterbi only needs to run on the segments between them.
        """
        emissions = self.emissions(features)
        trans = self.transitions
        gain = (trans - trans[:, [OUTSIDE]]).max(axis=0) + (
            trans - trans[[OUTSIDE]]
        ).max(axis=1)
        active = np.flatnonzero(
            (emissions[:, BEGIN] >= -gain[BEGIN])
            | (emissions[:, INSIDE] >= -gain[INSIDE])
        )
        tags = np.full(len(emissions), OUTSIDE)
        tags[active] = viterbi(
            emissions[active],
            trans,
            start_mask[active] | (np.diff(active, prepend=-2) > 1),
        )
        return tags


def _indices_by_timestep(start_mask: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the token indices of all sequences at each timestep, starting from the second."""
    indices = np.flatnonzero(start_mask)
    is_continuation = np.append(~start_mask, False)
    while len(indices := indices[is_continuation[indices + 1]] + 1):
        yield indices


def viterbi(
    emissions: np.ndarray, transitions: np.ndarray, start_mask: np.ndarray
) -> np.ndarray:
    """Return the highest-scoring tags for each sequence, breaking ties by lowest tag index."""
    scores = emissions.astype(float) + transitions[OUTSIDE]
    backpointers = np.zeros(emissions.shape, np.int8)
    timesteps = list(_indices_by_timestep(start_mask))
    for indices in timesteps:
        candidates = scores[indices - 1][:, :, None] + transitions
        backpointers[indices], scores[indices] = (
            candidates.argmax(axis=1),
            candidates.max(axis=1) + emissions[indices],
        )
    tags = (scores + transitions[:, OUTSIDE]).argmax(axis=1)
    for indices in reversed(timesteps):
        tags[indices - 1] = backpointers[indices, tags[indices]]
    return tags


def marginals(
    emissions: np.ndarray, transitions: np.ndarray, start_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token tag marginals and expected transition counts with the forward-backward algorithm."""

    def normalise(rows: np.ndarray) -> np.ndarray:
        return rows / (rows @ np.ones(len(TAGS)))[:, None]

    emit = np.exp(emissions.astype(float))
    trans = np.exp(transitions)
    steps = list(_indices_by_timestep(start_mask))
    forward = normalise(emit * trans[OUTSIDE])
    backward = np.tile(trans[:, OUTSIDE], (len(emit), 1))
    for indices in steps:
        forward[indices] = normalise((forward[indices - 1] @ trans) * emit[indices])
    for indices in reversed(steps):
        backward[indices - 1] = normalise((emit[indices] * backward[indices]) @ trans.T)
    tag_probs = normalise(forward * backward)

    incoming = np.roll(forward, 1, axis=0)
    outgoing = emit * backward
    incoming[start_mask] = np.eye(len(TAGS))[OUTSIDE]
    expected_counts = trans * (
        incoming.T
        @ (outgoing / np.einsum("ij,ij->i", incoming @ trans, outgoing)[:, None])
    )
    expected_counts[:, OUTSIDE] += tag_probs[np.roll(start_mask, -1)].sum(axis=0)
    return tag_probs, expected_counts


def train_crf(
    features: np.ndarray,
    start_mask: np.ndarray,
    tags: np.ndarray,
    n_features: int,
    steps: int,
) -> ChainCrf:
    """Train a CRF by maximum likelihood with L2 regularisation."""
    model = ChainCrf(
        np.zeros((n_features, 2), np.float32), np.zeros((len(TAGS), len(TAGS)))
    )
    observed_counts = np.zeros_like(model.transitions)
    np.add.at(
        observed_counts, (np.where(start_mask, OUTSIDE, np.roll(tags, 1)), tags), 1
    )
    np.add.at(observed_counts, (tags[np.roll(start_mask, -1)], OUTSIDE), 1)
    one_hot_tags = np.eye(len(TAGS))[tags]

    def compute_gradients() -> tuple[np.ndarray, np.ndarray]:
        tag_probs, expected_counts = marginals(
            model.emissions(features), model.transitions, start_mask
        )
        errors = np.ascontiguousarray((tag_probs - one_hot_tags).T[[BEGIN, INSIDE]])
        d_weights = np.stack(
            [
                sum(np.bincount(row, error, n_features) for row in features)
                for error in errors
            ],
            1,
        )
        return (
            d_weights + _PENALTY * model.weights,
            expected_counts - observed_counts + _PENALTY * model.transitions,
        )

    minimise(model, compute_gradients, steps, _LEARNING_RATE)
    return model
