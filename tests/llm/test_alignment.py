"""Test sequence alignment against a reference dynamic programming LCS implementation."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from launchlens.llm import alignment
from launchlens.llm.alignment import has_common_subsequence, lcs_positions

SEQUENCES = st.lists(st.integers(0, 4), max_size=25)


def reference_lcs(left, right) -> int:
    row = [0] * (len(right) + 1)
    for left_item in left:
        prev_row, row = row, [0]
        for j, right_item in enumerate(right):
            row.append(
                prev_row[j] + 1
                if left_item == right_item
                else max(prev_row[j + 1], row[j])
            )
    return row[-1]


@given(SEQUENCES, SEQUENCES)
@settings(deadline=None, database=None)
def test_lcs_positions_form_longest_common_subsequence(left, right):
    positions = lcs_positions(np.array(left), np.array(right))
    remaining = iter(right)
    assert positions == sorted(set(positions)) and len(positions) == reference_lcs(
        left, right
    )
    assert all(left[position] in remaining for position in positions)


@given(SEQUENCES, SEQUENCES)
@settings(deadline=None, database=None)
def test_has_common_subsequence_is_exact_at_lcs_length(left, right):
    lcs_length = reference_lcs(left, right)
    assert has_common_subsequence(np.array(left), np.array(right), lcs_length)
    assert not has_common_subsequence(np.array(left), np.array(right), lcs_length + 1)


def test_band_widens_to_find_off_diagonal_alignment():
    items = np.arange(3000)
    assert has_common_subsequence(
        items, np.roll(items, 700), 2300
    ) and not has_common_subsequence(items, np.roll(items, 700), 2301)


@given(SEQUENCES, SEQUENCES, st.integers(0, 30), st.integers(0, 30))
@settings(deadline=None, database=None, max_examples=500)
def test_sparse_lcs_lengths_match_banded_dp(left, right, lookbehind, lookahead):
    band_args = np.array(left), np.array(right), lookbehind, lookahead
    assert (
        alignment._lcs_lengths(*band_args).tolist()
        == alignment._fill_band(*band_args).tolist()
    )


def test_binary_sequences_match_reference_lcs():
    left, right = np.random.default_rng(0).integers(2, size=(2, 400))
    lcs_length = reference_lcs(left.tolist(), right.tolist())
    assert len(lcs_positions(left, right)) == lcs_length
    assert has_common_subsequence(
        left, right, lcs_length
    ) and not has_common_subsequence(left, right, lcs_length + 1)


def test_long_rotated_sequence_aligns_without_banded_dp(monkeypatch):
    monkeypatch.delattr(alignment, "_fill_band")
    items = np.arange(300_000)
    rotated = np.roll(items, 20_000)
    assert has_common_subsequence(
        items, rotated, 280_000
    ) and not has_common_subsequence(items, rotated, 280_001)
    assert lcs_positions(items, rotated) == list(range(280_000))
