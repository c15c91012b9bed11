"""Test on synthetic data that boosted models avoid redundant or serial work without changing their results."""

from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pytest

from launchlens.functions import tree_shapley
from launchlens.models.preparation import FeatureScale, with_deterministic_layout
from launchlens.operators.launch_features import FEATURES
from tests.test_models import make_synthetic_products, to_spark

SCALES = (FeatureScale("signal"), FeatureScale("gappy"), FeatureScale("skewed"))


@pytest.fixture(scope="module")
def products(spark):
    return with_deterministic_layout(
        to_spark(
            spark,
            make_synthetic_products(600).assign(
                split=["train", "train", "validation"] * 200
            ),
        )
    )


@pytest.mark.parametrize("depth", [1, 8, 9])
def test_shapley_values_are_additive_and_reuse_quadrature_rule_at_any_depth(
    monkeypatch, depth
):
    leggauss_spy = Mock(wraps=np.polynomial.legendre.leggauss)
    monkeypatch.setattr(np.polynomial.legendre, "leggauss", leggauss_spy)
    rows = np.random.default_rng(0).integers(8, size=(500, depth + 2)).astype(float)
    path = np.zeros(depth), np.full(depth, 6.0), np.full(depth, 0.75)
    leaves = [
        tree_shapley.Leaf(offset + 1.0, offset + np.arange(depth), *path)
        for offset in range(3)
    ]
    shapley_values = tree_shapley.contributions(
        rows, tree_shapley.build_contribution_tables(leaves)
    )
    predictions = sum(
        leaf.value * ((rows > 0) & (rows <= 6))[:, leaf.features].all(axis=1)
        for leaf in leaves
    )
    assert shapley_values.sum(axis=1) + tree_shapley.expected_value(
        leaves
    ) == pytest.approx(predictions)
    assert leggauss_spy.call_count == 1
