"""Column expressions for review text. Lengths are in code points, and whitespace follows the Unicode definition."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from launchlens.functions.numeric import as_column

# The end of a review body holds its conclusion, so scoring it ranks reviews almost the same as the full text.
TAIL_CHARS = 500
POLARITY_THRESHOLD = 0.05

STAR_PHRASES = {
    1: "one star",
    2: "two star",
    3: "three star",
    4: "four star",
    5: "five star",
}

# Every character with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\N{OGHAM SPACE MARK}"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}\N{NARROW NO-BREAK SPACE}"
    + "\N{MEDIUM MATHEMATICAL SPACE}\N{IDEOGRAPHIC SPACE}"
)
_WORD_CHARS = r"\p{L}\p{N}_"


def or_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def strip(text: Column | str) -> Column:
    """Trim leading and trailing whitespace, treating null as an empty string."""
    return F.btrim(or_empty(text), F.lit(WHITE_SPACE))


def may_exceed(text: Column | str, max_chars: int) -> Column:
    """Check whether the text may exceed ``max_chars`` characters, using its byte length as a cheap upper bound."""
    return F.octet_length(text) > max_chars


def head(text: Column | str, max_chars: int) -> Column:
    """Return the first ``max_chars`` characters."""
    return F.when(
        may_exceed(text, max_chars), F.left(text, F.lit(max_chars))
    ).otherwise(as_column(text))


def tail(text: Column | str, max_chars: int = TAIL_CHARS) -> Column:
    """Return the last ``max_chars`` characters."""
    return F.when(
        may_exceed(text, max_chars), F.right(text, F.lit(max_chars))
    ).otherwise(as_column(text))


def sentences(*parts: Column | str) -> Column:
    """Concatenate the parts with '. ', treating nulls as empty strings."""
    return F.concat_ws(". ", *map(or_empty, parts))


def trimmed_sentences(first: Column | str, second: Column | str) -> Column:
    """Concatenate two parts like ``sentences``, trimming each part and the result."""
    return F.rtrim(F.concat(strip(first), F.lit(". "), strip(second)))


def sentiment_input_text() -> Column:
    """Build the default input for sentiment scoring: the title and the end of the body."""
    return sentences("title", tail("text"))


def full_review_text() -> Column:
    """Concatenate the title and the full body, separated by a space."""
    return F.concat_ws(" ", or_empty("title"), or_empty("text"))


def review_length() -> Column:
    """Return the length of ``full_review_text`` without building the string."""
    return F.length(or_empty("title")) + F.length(or_empty("text")) + 1


def _phrase_pattern(phrase: str) -> str:
    return r"[\p{IsWhite_Space}-]*+".join(phrase.split())


def mentions_stars(title: Column | str, stars: int) -> Column:
    """Check the title for the star phrase on word boundaries: 'One-Star' and 'onestar' match, 'One stars' doesn't."""
    return or_empty(title).rlike(
        f"(?iu)(?:^|[^{_WORD_CHARS}]){_phrase_pattern(STAR_PHRASES[stars])}(?![{_WORD_CHARS}])"
    )


def is_star_phrase_only(title: Column | str, stars: int) -> Column:
    """Check whether the title is only the star phrase, ignoring case and surrounding punctuation ('ONE STAR!!!')."""
    return or_empty(title).rlike(
        rf"(?iu)\A[^{_WORD_CHARS}]*+{_phrase_pattern(STAR_PHRASES[stars])}[^{_WORD_CHARS}]*+\z"
    )


def polarity(sentiment: Column | str) -> Column:
    """Classify a score as 'positive', 'negative' or 'neutral' (absolute value below ``POLARITY_THRESHOLD``)."""
    sentiment = as_column(sentiment)
    return (
        F.when(sentiment >= POLARITY_THRESHOLD, "positive")
        .when(sentiment <= -POLARITY_THRESHOLD, "negative")
        .otherwise("neutral")
    )
