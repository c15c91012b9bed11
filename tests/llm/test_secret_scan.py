"""Tests for the base patterns, the conditional random field (CRF) and redaction. All credentials here are fake."""

import hashlib
import itertools
import random
import re
import string

import numpy as np
import pyarrow as pa
import pytest

from launchlens.llm import queries
from launchlens.llm.chain_crf import OUTSIDE, TAGS, ChainCrf, marginals, viterbi

KEY = "".join(random.Random(1).choices(string.ascii_letters + string.digits, k=36))


def reference_base_scan(text: str, assign_group: int = 2) -> list[tuple[str, int, int]]:
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    matches = re.finditer(assign_pattern, text, re.IGNORECASE | re.ASCII)
    spans = [("assign", *m.span(assign_group)) for m in matches if len(m[2]) >= 6]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    emissions = rng.normal(size=(10, 3))
    transitions = rng.normal(size=(3, 3))
    start_mask = np.isin(np.arange(10), [0, 1, 6])
    expected_tags = []
    expected_marginals = []
    expected_transition_counts = np.zeros((3, 3))
    for scores in np.split(emissions, [1, 6]):
        paths = np.array(
            [
                (OUTSIDE, *path, OUTSIDE)
                for path in itertools.product(TAGS, repeat=len(scores))
            ]
        )
        path_scores = transitions[paths[:, :-1], paths[:, 1:]].sum(1) + scores[
            np.arange(len(scores)), paths[:, 1:-1]
        ].sum(1)
        path_probs = np.exp(path_scores) / np.exp(path_scores).sum()
        expected_tags += paths[path_scores.argmax(), 1:-1].tolist()
        expected_marginals += list(
            np.einsum("p,ptk->tk", path_probs, np.eye(3)[paths[:, 1:-1]])
        )
        np.add.at(
            expected_transition_counts,
            (paths[:, :-1], paths[:, 1:]),
            path_probs[:, None],
        )
    assert viterbi(emissions, transitions, start_mask).tolist() == expected_tags
    for actual, expected in zip(
        marginals(emissions, transitions, start_mask),
        (expected_marginals, expected_transition_counts),
    ):
        np.testing.assert_allclose(actual, expected)


def test_skipping_unambiguous_tokens_matches_full_viterbi():
    rng = np.random.default_rng(0)
    crf = ChainCrf(rng.normal(-2, 4, size=(50, 2)), rng.normal(size=(3, 3)))
    features = rng.integers(50, size=(2, 5000))
    start_mask = np.arange(5000) % 17 == 0
    assert (
        crf.decode(features, start_mask)
        == viterbi(crf.emissions(features), crf.transitions, start_mask)
    ).all()
