"""Tokenize a batch of texts and extract shape, context and file-level features for each token.

A token is a run of letters, digits, ``-_+/`` and non-ASCII characters. A gap is the text between two tokens.
"""

import math
import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# API key prefixes of widely used services.
KEY_PREFIXES = (
    "AKI",
    "ASI",
    "AIz",
    "eyJ",
    "gho",
    "ghp",
    "ghs",
    "glp",
    "hf_",
    "npm",
    "sk-",
    "sk_",
    "xox",
)
# Cue words that indicate a secret or a non-secret value follows. Tokens are matched against them by suffix.
SECRET_CUES = (
    "password",
    "passwd",
    "passphrase",
    "pwd",
    "secret",
    "token",
    "key",
    "credential",
    "bearer",
    "basic",
)
NON_SECRET_CUES = (
    "_id",
    "uid",
    "url",
    "_name",
    "_path",
    "version",
    "commit",
    "sha256",
    "checksum",
)
PRIVATE_KEY_MARKER = b"PRIVATE KEY-----"

# A token's shape is a bitmask of the character classes it contains. Gaps are encoded the same way.
_SHAPE_BITS = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    (string.ascii_lowercase[6:] + string.ascii_uppercase[6:]).encode(),
    b"-_",
    b"+/",
    bytes(range(128, 256)),
)
_GAP_BITS = (b" \t", b"\r\n", b".", b"=:", b"\"'`", b"@", b"!#$%&*?^~")
_LENGTH_EDGES = (2, 4, 6, 8, 12, 16, 20, 24, 32, 40, 64)
_SETTING_SHARE_EDGES = (0.001, 0.03, 0.2)
# The lowest three bits of a shape: lower case, upper case and digit.
_CASE_MASK = 0b111

# The cardinality of each base feature, followed by the templates that define the feature crosses.
_FEATURE_CARDINALITIES = {
    "shape": 2 ** len(_SHAPE_BITS),
    "case": _CASE_MASK + 1,
    "length": len(_LENGTH_EDGES) + 1,
    "switching": 6,
    "key_start": len(KEY_PREFIXES) + 1,
    "file": 2 * (len(_SETTING_SHARE_EDGES) + 1),
    **dict.fromkeys(("gap_before", "gap_after"), 2 ** len(_GAP_BITS)),
    **dict.fromkeys(("cue", "cue_before", "cue_two_before"), 3),
    **dict.fromkeys(("oddness", "oddness_before", "oddness_after"), 4),
}
_FEATURE_TEMPLATES = (
    ("shape", "length"),
    ("case", "switching", "length"),
    ("key_start", "oddness"),
    ("cue", "case"),
    ("cue_before", "gap_before", "oddness"),
    ("cue_before", "cue_two_before", "oddness"),
    ("oddness_before", "gap_before"),
    ("oddness_after", "gap_after"),
    ("file", "oddness"),
)
_TEMPLATE_OFFSETS = np.cumsum(
    [
        0,
        *(
            math.prod(_FEATURE_CARDINALITIES[name] for name in template)
            for template in _FEATURE_TEMPLATES
        ),
    ]
)
FEATURE_COUNT = int(_TEMPLATE_OFFSETS[-1])


class Tokens(NamedTuple):
    """Per-token arrays: text index, byte range in that text, first-token flag, and one feature index per template."""

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray
    features: np.ndarray


def _bit_table(char_classes: Sequence[bytes]) -> bytes:
    return bytes(
        sum(1 << bit for bit, chars in enumerate(char_classes) if byte in chars)
        for byte in range(256)
    )


_SHAPE_TABLE = _bit_table(_SHAPE_BITS)
_GAP_TABLE = _bit_table(_GAP_BITS)
_LENGTH_CLASSES = np.digitize(np.arange(_LENGTH_EDGES[-1] + 1), _LENGTH_EDGES).astype(
    np.uint8
)


def _read_uint64(data: bytes, offsets: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at each byte offset."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))[offsets]


def _match_key_prefixes(token_prefixes: np.ndarray) -> np.ndarray:
    first_three = (token_prefixes & 0xFFFFFF).astype(np.uint32)
    prefix_ids = np.zeros(len(token_prefixes), np.uint8)
    for prefix_id, prefix in enumerate(KEY_PREFIXES, 1):
        prefix_ids[first_three == int.from_bytes(prefix.encode(), "little")] = prefix_id
    return prefix_ids


def _match_cues(token_suffixes: np.ndarray) -> np.ndarray:
    cue_types = np.zeros(len(token_suffixes), np.uint8)
    for cue_type, words in enumerate((SECRET_CUES, NON_SECRET_CUES), 1):
        for suffix in (word.encode()[-8:] for word in words):
            cue_types[
                token_suffixes >> 8 * (8 - len(suffix))
                == int.from_bytes(suffix, "little")
            ] = cue_type
    return cue_types


def extract_token_features(texts: Sequence[bytes]) -> Tokens:
    """Tokenize the texts and extract features. A token's features don't depend on the other texts in the batch."""
    padding = b"\n" * 8
    data = padding + padding.join(texts) + padding
    text_starts = np.cumsum(
        [len(padding), *(len(text) + len(padding) for text in texts)]
    )
    shape_masks = np.frombuffer(data.translate(_SHAPE_TABLE), np.uint8)
    boundaries = np.flatnonzero(np.diff(shape_masks > 0)) + 1
    starts = boundaries[::2].copy()
    ends = boundaries[1::2].copy()
    token_counts = np.diff(np.searchsorted(starts, text_starts))
    text_indices = np.repeat(np.arange(len(texts)), token_counts)
    lengths = ends - starts
    is_first = np.diff(text_indices, prepend=-1) > 0
    is_last = np.roll(is_first, -1)
    newline_mask = _GAP_TABLE[ord("\n")]

    def lag(values: np.ndarray, default: int = 0) -> np.ndarray:
        return np.where(is_first, default, np.roll(values, 1))

    # Random strings switch between lower case, upper case and digits far more often than identifiers do.
    cases = shape_masks & _CASE_MASK
    transitions = np.flatnonzero(
        (cases[1:] != cases[:-1]) & (cases[1:] > 0) & (cases[:-1] > 0)
    )
    transitions = np.bincount(
        np.searchsorted(ends, transitions, "right"), minlength=len(starts)
    )
    shape = np.bitwise_or.reduceat(shape_masks, starts)
    is_irregular = (transitions > 1) | (
        (transitions > 0) & (shape & _SHAPE_TABLE[ord("0")] > 0)
    )
    randomness = (
        is_irregular.astype(np.uint8)
        + (is_irregular & (lengths >= 8))
        + ((lengths >= 16) & (4 * transitions > lengths))
    )
    gap_masks = np.frombuffer(data.translate(_GAP_TABLE), np.uint8)
    gap_after = np.where(is_last, newline_mask, np.bitwise_or.reduceat(gap_masks, ends))
    cue = _match_cues(_read_uint64(data.lower(), ends - 8))
    assignment_counts = np.bincount(
        text_indices[gap_after & _GAP_TABLE[ord("=")] > 0], minlength=len(texts)
    )
    file_class = 2 * np.digitize(
        assignment_counts / token_counts.clip(min=1), _SETTING_SHARE_EDGES
    )
    file_class += np.array([PRIVATE_KEY_MARKER in text for text in texts], bool)

    base_features = {
        "shape": shape,
        "case": shape & _CASE_MASK,
        "length": _LENGTH_CLASSES.take(lengths, mode="clip"),
        "switching": np.minimum(
            np.ceil(8 * transitions / lengths), _FEATURE_CARDINALITIES["switching"] - 1
        ).astype(np.uint8),
        "key_start": _match_key_prefixes(_read_uint64(data, starts)),
        "file": np.repeat(file_class.astype(np.uint8), token_counts),
        "gap_before": lag(gap_after, newline_mask),
        "gap_after": gap_after,
        "cue": cue,
        "cue_before": lag(cue),
        "cue_two_before": lag(lag(cue)),
        "oddness": randomness,
        "oddness_before": lag(randomness),
        "oddness_after": np.where(is_last, 0, np.roll(randomness, -1)),
    }
    features = np.zeros((len(_FEATURE_TEMPLATES), len(starts)), np.int32)
    for feature, template, offset in zip(
        features, _FEATURE_TEMPLATES, _TEMPLATE_OFFSETS.tolist()
    ):
        for name in template:
            feature *= _FEATURE_CARDINALITIES[name]
            feature += base_features[name]
        feature += offset
    return Tokens(
        text_indices,
        starts - text_starts[text_indices],
        ends - text_starts[text_indices],
        is_first,
        features,
    )
