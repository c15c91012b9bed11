"""Exact Shapley values of an additive tree ensemble for a batch of rows (Lundberg et al. 2020; Yang 2021).

A leaf's contributions depend only on which of its path conditions a row satisfies. Paths are short, so
contributions are precomputed in one lookup table per leaf. This module is serialized to executors by value
and must not import the rest of the package.
"""

from typing import NamedTuple

import numpy as np


class Leaf(NamedTuple):
    """A leaf's value and, for each feature on its path, the interval (``lows``, ``highs``] that leads to it
    and the fraction of training rows that satisfy those splits."""

    value: float
    features: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    fractions: np.ndarray


def _leaf_contributions(
    leaf: Leaf, points: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute the leaf's contribution to each of its features for every bitmask of satisfied path conditions.

    If every other feature is included with probability t, a feature's marginal contribution is a polynomial in t.
    Its integral over [0, 1] is the Shapley value, which Gaussian quadrature computes exactly.
    """
    num_features = len(leaf.features)
    satisfied = (np.arange(2**num_features)[:, None] >> np.arange(num_features)) & 1
    inclusion_prob = (points[:, None, None] + 1) / 2
    pass_prob = inclusion_prob * satisfied + (1 - inclusion_prob) * leaf.fractions
    others_pass_prob = pass_prob.prod(axis=2, keepdims=True) / pass_prob
    return (
        leaf.value
        * (satisfied - leaf.fractions)
        * np.tensordot(weights / 2, others_pass_prob, 1)
    )


def build_contribution_tables(leaves: list[Leaf]) -> list[tuple]:
    """Precompute the lookup tables for ``contributions`` as plain arrays. Single-leaf trees contribute to no feature."""
    leaves = [leaf for leaf in leaves if len(leaf.features)]
    quadrature = {
        count: np.polynomial.legendre.leggauss(count)
        for count in {len(leaf.features) for leaf in leaves}
    }
    return [
        (
            leaf.features,
            leaf.lows,
            leaf.highs,
            _leaf_contributions(leaf, *quadrature[len(leaf.features)]),
        )
        for leaf in leaves
    ]


def expected_value(leaves: list[Leaf]) -> float:
    """Return the SHAP base value: the model's mean output over its training rows."""
    return float(sum(leaf.value * leaf.fractions.prod() for leaf in leaves))


def contributions(rows: np.ndarray, tables: list[tuple]) -> np.ndarray:
    """Compute the Shapley value of every feature for every row."""
    # Each leaf reads and updates a few features across all rows, so store each feature contiguously.
    columns = np.ascontiguousarray(rows.T)
    shap_values = np.zeros_like(columns)
    for features, lows, highs, leaf_table in tables:
        bitmask = np.zeros(len(rows), np.min_scalar_type(len(leaf_table)))
        for feature, low, high in zip(features[::-1], lows[::-1], highs[::-1]):
            bitmask += bitmask + ((columns[feature] > low) & (columns[feature] <= high))
        bitmask = bitmask.astype(np.intp)
        for feature, feature_contributions in zip(features, leaf_table.T):
            shap_values[feature] += feature_contributions.take(bitmask)
    return shap_values.T
