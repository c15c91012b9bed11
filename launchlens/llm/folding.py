"""Normalise obfuscated text for lexicon matching: case, homoglyphs, leetspeak and invisible characters."""

import re
import sys
import unicodedata

import numpy as np

# Maps Cyrillic and Greek letters to visually similar Latin letters.
HOMOGLYPHS = {
    **dict(zip("авекмнорстухѕіјһԁԛԝ", "abekmhopctyxsijhdqw")),
    **dict(zip("αβεζικνορτυχΗΜΝΥ", "abezikvoptuxhmny")),
}
# Maps leetspeak digits and symbols to the letters they represent.
LEET_SUBSTITUTIONS = dict(zip("0134578@$!", "oieastbasi"))

# Matches the Unicode names of styled Latin letters that NFKC doesn't reduce to a plain letter, such as small capitals.
_STYLED_LETTER = re.compile(
    r"(?:LATIN (?:LETTER SMALL CAPITAL|SMALL LETTER (?:DOTLESS|SCRIPT))"
    r"|(?:NEGATIVE \w+|PARENTHESIZED) LATIN \w+ LETTER) ([A-Z])"
)
# Matches the Unicode names of purely decorative marks, such as strikethroughs, underlines and enclosures.
_DECORATION = re.compile(
    r"COMBINING .*(?:OVERLAY|LOW LINE|OVERLINE|ENCLOSING|JOINER)|VARIATION SELECTOR"
)
_LEET_TRANSLATION = str.maketrans(LEET_SUBSTITUTIONS)
_LEET_SYMBOLS = "".join(
    character for character in LEET_SUBSTITUTIONS if not character.isdigit()
)
_LEET_RUN = re.compile(f"[0-9{re.escape(_LEET_SYMBOLS)}]+")
_SYMBOL_RUN = re.compile(
    f" ?[{re.escape(_LEET_SYMBOLS)}][ {re.escape(_LEET_SYMBOLS)}]*"
)
_UNSEEN, _INVISIBLE, _SPACE = 0, 1, ord(" ")


def _folded_code_point(character: str) -> int:
    name = unicodedata.name(character, "")
    styled_match = _STYLED_LETTER.fullmatch(name)
    base_char = (
        styled_match[1] if styled_match else unicodedata.normalize("NFKC", character)
    )
    base_char = base_char if len(base_char) == 1 else character
    lower = base_char.lower()[0]
    folded = HOMOGLYPHS.get(base_char) or HOMOGLYPHS.get(lower, lower)
    category = unicodedata.category(folded)
    if category == "Cf" or _DECORATION.match(name):
        return _INVISIBLE
    # Leetspeak uses "1" for both "i" and "l", so fold both letters to "i".
    return (
        ord(folded.replace("l", "i"))
        if category[0] in "LMN" or folded in LEET_SUBSTITUTIONS
        else _SPACE
    )


def _decode_leet(run: re.Match) -> str:
    """Decode a leetspeak run if it is adjacent to a letter. Symbols at the end of a word are left as punctuation."""
    if run.string[run.end()] != " ":
        return run[0].translate(_LEET_TRANSLATION)
    word_suffix = (
        run[0].rstrip(_LEET_SYMBOLS) if run.string[run.start() - 1] != " " else ""
    )
    return word_suffix.translate(_LEET_TRANSLATION) + run[0][len(word_suffix) :]


class TextNormalizer:
    """Normalises text using a lazily populated lookup table. Accents are preserved because they distinguish words."""

    def __init__(self):
        self._table = np.full(sys.maxunicode + 1, _UNSEEN, "<u4")

    def __call__(self, text: str) -> str:
        """Return the normalised text, with a single space before and after each word."""
        raw_code_points = np.frombuffer(
            unicodedata.normalize("NFC", f" {text} ").encode("utf-32-le"), "<u4"
        )
        code_points = self._table.take(raw_code_points)
        if code_points.min() < _SPACE:
            for code_point in np.unique(
                raw_code_points[code_points == _UNSEEN]
            ).tolist():
                self._table[code_point] = _folded_code_point(chr(code_point))
            code_points = self._table.take(raw_code_points)
            code_points = code_points[code_points != _INVISIBLE]
        keep_mask = code_points != _SPACE
        keep_mask[:-1] |= keep_mask[1:]
        folded = code_points[keep_mask].tobytes().decode("utf-32-le") + " "
        folded = _LEET_RUN.sub(_decode_leet, folded)
        return (
            _SYMBOL_RUN.sub(" ", folded)
            if any(symbol in folded for symbol in _LEET_SYMBOLS)
            else folded
        )
