"""Linear-space longest common subsequence (LCS) algorithms for two arrays of hashes."""

from bisect import bisect_left

import numpy as np

_FIRST_BAND, _BAND_GROWTH = 64, 8
# Cost per matching cell visited and overhead per row, relative to one cell of a vectorised row update.
_MATCH_COST, _ROW_COST = 50, 600


def _fill_band(
    left: np.ndarray, right: np.ndarray, lower_width: int, upper_width: int
) -> np.ndarray:
    dp_row = np.zeros(len(right) + 1, np.int32)
    for pos, item in enumerate(left[: len(right) + lower_width]):
        low = max(pos - lower_width, 0)
        high = min(pos + upper_width + 1, len(right))
        band = dp_row[low + 1 : high + 1]
        np.maximum.accumulate(
            np.maximum(band, dp_row[low:high] + (right[low:high] == item)), out=band
        )
    return np.maximum.accumulate(dp_row)


def _matches_in_band(
    left: np.ndarray, right: np.ndarray, lower_width: int, upper_width: int
) -> tuple[np.ndarray, ...]:
    """Return the positions in ``right`` sorted by value, and the start and end offsets of each left item's matches."""
    codes = np.unique(np.concatenate([left, right]), return_inverse=True)[1] * len(
        right
    )
    right_keys = np.sort(codes[len(left) :] + np.arange(len(right)))
    left_positions = np.arange(len(left))
    bounds = (
        codes[: len(left)] + (left_positions + offset).clip(0, len(right))
        for offset in (-lower_width, upper_width + 1)
    )
    return right_keys % max(len(right), 1), *(
        np.searchsorted(right_keys, bound) for bound in bounds
    )


def _lcs_lengths(
    left: np.ndarray, right: np.ndarray, lower_width: int, upper_width: int
) -> np.ndarray:
    """Return the LCS length of ``left`` with each prefix of ``right``, within a band around the diagonal.

    Lines and shingles rarely repeat, so matches are sparse and only matching cells are visited (Hunt and
    Szymanski, 1977). When matches are dense, filling the whole band is faster and gives the same result.
    """
    positions, match_starts, match_ends = _matches_in_band(
        left, right, lower_width, upper_width
    )
    if (match_ends - match_starts).sum() * _MATCH_COST > len(left) * (
        min(lower_width + upper_width, len(right)) + _ROW_COST
    ):
        return _fill_band(left, right, lower_width, upper_width)
    # thresholds[k] is the earliest position in ``right`` at which a common subsequence of length k + 1 ends.
    thresholds, positions = [], positions.tolist()
    for start, end in zip(memoryview(match_starts), memoryview(match_ends)):
        for pos in reversed(positions[start:end]):
            length = bisect_left(thresholds, pos)
            thresholds[length : length + 1] = [pos]
    return np.searchsorted(thresholds, np.arange(len(right) + 1))


def _common_affix_lengths(left: np.ndarray, right: np.ndarray) -> tuple[int, int]:
    """Return the lengths of the non-overlapping common prefix and suffix. Some optimal alignment includes both."""

    def common_prefix_length(a: np.ndarray, b: np.ndarray) -> int:
        mismatches = np.flatnonzero(a[: len(b)] != b[: len(a)])
        return int(mismatches[0]) if len(mismatches) else min(len(a), len(b))

    prefix_len = common_prefix_length(left, right)
    return prefix_len, common_prefix_length(
        left[prefix_len:][::-1], right[prefix_len:][::-1]
    )


def lcs_positions(left: np.ndarray, right: np.ndarray) -> list[int]:
    """Return the positions in ``left`` of one longest common subsequence, using Hirschberg's algorithm."""
    prefix_len, suffix_len = _common_affix_lengths(left, right)
    suffix_positions = range(len(left) - suffix_len, len(left))
    left, right = (
        left[prefix_len : len(left) - suffix_len],
        right[prefix_len : len(right) - suffix_len],
    )
    if len(left) <= 1 or not len(right):
        inner_positions = [pos for pos, item in enumerate(left) if item in right]
    else:
        mid = len(left) // 2
        full_width = len(left) + len(right)
        forward = _lcs_lengths(left[:mid], right, full_width, full_width)
        backward = _lcs_lengths(left[mid:][::-1], right[::-1], full_width, full_width)
        split_pos = int(np.argmax(forward + backward[::-1]))
        inner_positions = lcs_positions(left[:mid], right[:split_pos])
        inner_positions += [
            mid + pos for pos in lcs_positions(left[mid:], right[split_pos:])
        ]
    return [
        *range(prefix_len),
        *(prefix_len + pos for pos in inner_positions),
        *suffix_positions,
    ]


def has_common_subsequence(left: np.ndarray, right: np.ndarray, min_len: int) -> bool:
    """Return whether the arrays have a common subsequence of at least ``min_len`` items.

    Such an alignment can skip only a bounded number of items on each side, which confines it to a band around
    the diagonal. Narrower bands are tried first.
    """
    left, right = left[np.isin(left, right)], right[np.isin(right, left)]
    prefix_len, suffix_len = _common_affix_lengths(left, right)
    left = left[prefix_len : len(left) - suffix_len]
    right = right[prefix_len : len(right) - suffix_len]
    min_len = min_len - prefix_len - suffix_len
    lower_width = len(left) - min_len
    upper_width = len(right) - min_len
    if min_len <= 0 or min(lower_width, upper_width) < 0:
        return min_len <= 0
    band_width = _FIRST_BAND
    while (
        _lcs_lengths(
            left, right, min(band_width, lower_width), min(band_width, upper_width)
        )[-1]
        < min_len
    ):
        if band_width >= max(lower_width, upper_width):
            return False
        band_width *= _BAND_GROWTH
    return True
