"""Lexicon-based sentiment scoring for an Arrow batch of texts, based on VADER (Hutto and Gilbert, ICWSM 2014).

A batch's tokens are stored in one flat array, so every rule is vectorized and nothing loops over texts.
The full rules follow the vaderSentiment package, except that emoticons, emoji and idioms come from a table
and are treated as lexicon entries with their own valence or boost.

This module is serialized to executors by value and must not import the rest of the package.
"""

import math
import re
import string
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Published VADER weights.
BOOST_BY_DISTANCE = {1: 1.0, 2: 0.95, 3: 0.9}
NEGATION = -0.74
BEFORE_CONTRAST, AFTER_CONTRAST = 0.5, 1.5
EMPHASIS_BY_EXCLAMATION_MARKS = (0.0, 0.292, 0.584, 0.876, 1.168)
EMPHASIS_BY_QUESTION_MARKS = (0.0, 0.0, 0.36, 0.54, 0.96)
CAPITALS = 0.733
NEVER_SO = 1.25
NORMALISER = 15

# Unicode whitespace, excluding the ASCII space.
_OTHER_SPACES = r"[\t-\r\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _alternation_pattern(entries: Iterable[str]) -> str:
    """Build a regex alternation that prefers the longest entry. Spaces in an entry match spaces or hyphens."""
    longest_first = sorted(entries, key=len, reverse=True)
    return "|".join(
        "[ -]+".join(map(re.escape, entry.split(" "))) for entry in longest_first
    )


class ExtraLexicon:
    """Supplementary lexicon of emoticons, emoji and idioms, built from rows of entry, kind, valence and boost."""

    def __init__(self, rows: Sequence[Mapping] = ()):
        self._rows = rows
        self._emoticon, self._emoji, self._idiom = (
            _alternation_pattern(
                row["entry"] for row in rows if row["kind"] == kind and row["entry"]
            )
            for kind in ("emoticon", "emoji", "idiom")
        )

    def __len__(self) -> int:
        return len(self._rows)

    def as_words(self, lexicon: pa.StructArray) -> pa.StructArray:
        """Return the lexicon with the extra entries prepended."""
        entries = pa.array(
            [{"token": row["entry"], **row} for row in self._rows], lexicon.type
        )
        return pa.concat_arrays([entries, lexicon])

    def isolate(self, texts: pa.Array) -> pa.Array:
        """Make each emoji and idiom a single token. Overlapping idioms resolve to the leftmost-longest match."""
        if self._emoji:
            texts = pc.replace_substring_regex(texts, self._emoji, r" \0 ")
        if not self._idiom:
            return texts
        # Newlines were already replaced, so they can delimit idioms: after the split, odd-indexed parts are idioms.
        parts = pc.split_pattern(
            pc.replace_substring_regex(texts, rf"(?i)\b(?:{self._idiom})\b", "\n\\0\n"),
            "\n",
        )
        offsets = parts.offsets.to_numpy()
        flat = parts.flatten()
        is_idiom = pa.array(
            (np.arange(len(flat)) - np.repeat(offsets[:-1], np.diff(offsets))) % 2 == 1
        )
        escaped = pc.replace_with_mask(
            flat,
            is_idiom,
            pc.replace_substring_regex(flat.filter(is_idiom), "[ -]+", "\t"),
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, escaped), pa.scalar("", flat.type)
        )

    def emoticons(self, vocabulary: pa.Array) -> pa.Array:
        """Return the emoticon each vocabulary entry matches, ignoring surrounding punctuation, or null if none."""
        if not self._emoticon:
            return pa.nulls(len(vocabulary), vocabulary.type)
        matches = pc.extract_regex(
            vocabulary, f"^[[:punct:]]*?(?P<emoticon>{self._emoticon})[[:punct:]]*$"
        )
        return pc.struct_field(matches, "emoticon")


def _split_on_spaces(
    texts: pa.Array, extras: ExtraLexicon
) -> tuple[pa.Array, np.ndarray]:
    """Split the texts after each space. Return the tokens, with their trailing space, and their row indices.

    The split only builds new offsets into the batch's data buffer, which is several times faster than copying tokens.
    """
    normalized = pc.replace_substring_regex(
        texts.fill_null("").cast(pa.large_string()), _OTHER_SPACES, " "
    )
    normalized = extras.isolate(normalized)
    _, offsets_buffer, data_buffer = normalized.buffers()
    text_offsets = np.frombuffer(offsets_buffer, np.int64, len(normalized) + 1)
    is_boundary = np.append(
        True, np.frombuffer(data_buffer, np.uint8, text_offsets[-1]) == ord(" ")
    )
    is_boundary[text_offsets] = True
    token_offsets = np.flatnonzero(is_boundary)
    rows = np.repeat(
        np.arange(len(normalized)),
        np.diff(np.searchsorted(token_offsets, text_offsets)),
    )
    return (
        pa.LargeStringArray.from_buffers(
            len(rows), pa.py_buffer(token_offsets), data_buffer
        ),
        rows,
    )


class Tokens:
    """Dictionary-encoded tokens of a batch, so each distinct token is normalized only once.

    ``spellings`` is the vocabulary, and ``spelling`` holds each token's vocabulary index.
    """

    def __init__(self, texts: pa.Array, extras: ExtraLexicon = ExtraLexicon()):
        raw_tokens, self.row = _split_on_spaces(texts, extras)
        encoded = pc.dictionary_encode(raw_tokens)
        self.text_count, self.extras = len(texts), extras
        self.spellings = pc.replace_substring(
            pc.ascii_rtrim(encoded.dictionary, " "), "\t", " "
        )
        self.unstripped = pc.utf8_lower(self.spellings)
        self.words = pc.ascii_trim(self.unstripped, string.punctuation)
        self.spelling = encoded.indices.to_numpy().astype(np.intp)

    def counts(self) -> pa.Array:
        """Count the non-empty, whitespace-delimited tokens in each text."""
        is_nonempty = (pc.binary_length(self.spellings).to_numpy() > 0)[self.spelling]
        return pa.array(np.bincount(self.row[is_nonempty], minlength=self.text_count))

    def emphasis(self, mark: str, weights_by_count: tuple[float, ...]) -> np.ndarray:
        """Look up each text's emphasis weight by its count of ``mark``. Higher counts use the last weight."""
        vocab_counts = pc.count_substring(self.spellings, mark).to_numpy()
        positions = np.flatnonzero((vocab_counts > 0)[self.spelling])
        counts = np.bincount(
            self.row[positions], vocab_counts[self.spelling[positions]], self.text_count
        )
        return np.take(weights_by_count, counts.astype(int), mode="clip")


class LexiconMatches:
    """The sentiment words in a batch of tokens, with lookups for neighbouring tokens in the same text.

    ``valence``, ``boost`` and ``negates`` are aligned with the vocabulary. Their last entry is a neutral
    sentinel for neighbours that fall outside the text.
    """

    def __init__(self, tokens: Tokens, words: pa.Array, lexicon: pa.StructArray):
        self.words = words
        self.text_count = tokens.text_count
        entries = lexicon.take(
            pc.index_in(words, value_set=lexicon.field("token").cast(words.type))
        )
        self.valence, self.boost, self.negates = (
            np.append(
                pc.struct_field(entries, name)
                .fill_null(default)
                .to_numpy(zero_copy_only=False),
                default,
            )
            for name, default in (("valence", 0.0), ("boost", 0.0), ("negates", False))
        )
        is_nonempty = (pc.binary_length(words).to_numpy() > 0)[tokens.spelling]
        self.spelling = tokens.spelling[is_nonempty]
        self.token_row = tokens.row[is_nonempty]
        self.position = np.flatnonzero((self.valence != 0)[self.spelling])
        self.row = self.token_row[self.position]
        self._neighbours, self._spelt = {}, {}

    def at(self, offset: int) -> np.ndarray:
        """Return the vocabulary index of the token at ``offset`` from each sentiment word."""
        if offset not in self._neighbours:
            target = self.position + offset
            clipped = target.clip(0, len(self.spelling) - 1)
            in_bounds = (clipped == target) & (self.token_row[clipped] == self.row)
            self._neighbours[offset] = np.where(
                in_bounds, self.spelling[clipped], len(self.words)
            )
        return self._neighbours[offset]

    def spelt(self, *words: str) -> np.ndarray:
        """Return a boolean mask of the vocabulary entries that match any of ``words``."""
        if words not in self._spelt:
            mask = pc.is_in(self.words, value_set=pa.array(words, self.words.type))
            self._spelt[words] = np.append(mask.to_numpy(zero_copy_only=False), False)
        return self._spelt[words]

    def word_at(self, offset: int, word: str) -> np.ndarray:
        """Check whether ``word`` occurs at ``offset`` from each sentiment word."""
        return self.spelt(word)[self.at(offset)]

    def compound(self, scores: np.ndarray, emphasis: np.ndarray) -> pa.Array:
        """Weight word scores before and after the first 'but', sum them per text and normalize to [-1, 1]."""
        but_positions = np.flatnonzero(self.spelt("but")[self.spelling])
        rows, first_indices = np.unique(
            self.token_row[but_positions], return_index=True
        )
        contrast_position = np.full(self.text_count, np.nan)
        contrast_position[rows] = but_positions[first_indices]
        conditions = [
            self.position < contrast_position[self.row],
            self.position > contrast_position[self.row],
        ]
        weights = np.select(conditions, [BEFORE_CONTRAST, AFTER_CONTRAST], 1.0)
        total = np.bincount(self.row, scores * weights, self.text_count)
        total = total + np.where(np.abs(total) > 1e-9, np.sign(total) * emphasis, 0.0)
        # Adding zero converts -0.0 to 0.0.
        return pa.array(np.round(total / np.sqrt(total * total + NORMALISER), 4) + 0.0)


def lookup_keys(tokens: Tokens) -> pa.Array:
    """Return each text's lexicon lookup keys: its lowercased tokens with and without surrounding punctuation."""
    forms = pa.concat_arrays([tokens.words, tokens.unstripped])
    form_indices = np.column_stack(
        [tokens.spelling, tokens.spelling + len(tokens.words)]
    ).ravel()
    offsets = 2 * np.searchsorted(tokens.row, np.arange(tokens.text_count + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), forms.take(form_indices))


def core_rules(tokens: Tokens, lexicon: pa.StructArray) -> pa.Array:
    """Score texts using valence, intensifiers, negation, contrast and exclamation marks."""
    matches = LexiconMatches(tokens, tokens.words, lexicon)
    valence = matches.valence[matches.at(0)]
    boost = sum(
        matches.boost[matches.at(-distance)] * weight
        for distance, weight in BOOST_BY_DISTANCE.items()
    )
    factor = np.where(matches.negates, NEGATION, 1.0)
    scores = (valence + np.sign(valence) * boost) * math.prod(
        factor[matches.at(-distance)] for distance in BOOST_BY_DISTANCE
    )
    return matches.compound(scores, tokens.emphasis("!", EMPHASIS_BY_EXCLAMATION_MARKS))


def full_rules(tokens: Tokens, lexicon: pa.StructArray) -> pa.Array:
    """Score texts using the core rules plus the extra lexicon, all-caps emphasis, special negations and question marks."""
    lexicon = tokens.extras.as_words(lexicon)
    # Lexicon entries may include punctuation, so look up the unstripped token too.
    in_lexicon = pc.is_in(
        tokens.unstripped, value_set=lexicon.field("token").cast(tokens.words.type)
    )
    emoticons = tokens.extras.emoticons(tokens.spellings)
    matches = LexiconMatches(
        tokens,
        pc.coalesce(emoticons, pc.if_else(in_lexicon, tokens.unstripped, tokens.words)),
        lexicon,
    )
    # Treat every n't contraction as a negation, even if it is not in the lexicon.
    matches.negates[:-1] |= pc.match_substring(matches.words, "n't").to_numpy(
        zero_copy_only=False
    )
    at, word_at = matches.at, matches.word_at

    # All-caps words get emphasis only if the text is not entirely uppercase.
    is_upper = pc.and_(pc.utf8_is_upper(tokens.spellings), emoticons.is_null())
    is_upper = np.append(is_upper.to_numpy(zero_copy_only=False), False)
    has_lower = pc.not_equal(
        tokens.spellings, pc.utf8_upper(tokens.spellings)
    ).to_numpy(zero_copy_only=False)
    caps_boost = (
        CAPITALS
        * (
            np.bincount(
                matches.token_row, has_lower[matches.spelling], tokens.text_count
            )
            > 0
        )[matches.row]
    )

    after_no = word_at(-1, "no") | word_at(-2, "no")
    after_no |= word_at(-3, "no") & matches.spelt("or", "nor")[at(-1)]
    scores = matches.valence[at(0)] * np.where(after_no, NEGATION, 1.0)
    scores += np.sign(scores) * caps_boost * is_upper[at(0)]

    so_between, doubt_between = np.zeros((2, len(scores)), bool)
    for distance, weight in BOOST_BY_DISTANCE.items():
        modifier = at(-distance)
        boost = matches.boost[modifier] + caps_boost * (
            is_upper[modifier] & (matches.boost[modifier] != 0)
        )
        special_cases = [
            word_at(-distance, "never") & so_between,
            word_at(-distance, "without") & doubt_between,
        ]
        factor = np.select(
            [*special_cases, matches.negates[modifier]], [NEVER_SO, 1.0, NEGATION], 1.0
        )
        # Words with nonzero valence do not act as modifiers.
        modified = (scores + np.sign(scores) * boost * weight) * factor
        scores = np.where(matches.valence[modifier] == 0, modified, scores)
        so_between |= matches.spelt("so", "this")[modifier]
        doubt_between |= word_at(-distance, "doubt")

    scores[word_at(-1, "least") & ~matches.spelt("at", "very")[at(-2)]] *= NEGATION

    # Boosters, and "no" before a sentiment word, act only as modifiers, even if the lexicon gives them a valence.
    scores[matches.boost[at(0)] != 0] = 0.0
    scores[word_at(0, "no") & (matches.valence[at(1)] != 0)] = 0.0

    emphasis = tokens.emphasis("!", EMPHASIS_BY_EXCLAMATION_MARKS)
    return matches.compound(
        scores, emphasis + tokens.emphasis("?", EMPHASIS_BY_QUESTION_MARKS)
    )
