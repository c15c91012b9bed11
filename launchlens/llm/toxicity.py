"""Score documents for toxicity with a weighted lexicon, matched by Aho-Corasick on normalized text.

The lexicon maps words, phrases and stems (written ``stem*``) to weights. It can be written by hand or learned from
labels. A text's density is its total match weight per word, and a logistic curve maps that density to a score.
"""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import batched

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from launchlens.llm.adam import sigmoid
from launchlens.llm.batches import Rows, map_rows, slice_by_bytes
from launchlens.llm.corpus import labelled_sample, sanitized_text
from launchlens.llm.folding import TextNormalizer
from launchlens.runtime import checkpoint

# Harmless phrases containing words that are insults in other contexts.
ALLOWED_PHRASES = (
    "trash bag",
    "trash bin",
    "trash can",
    "take out the trash",
    "garbage can",
    "garbage collection",
    "soap scum",
    "clown fish",
    "circus clown",
    "idiot proof",
    "dumb waiter",
)
# Longer texts are scored on their densest window of this many words, so padding can't dilute a toxic passage.
SEGMENT_WORDS = 500
# Added to every word count, so a single match doesn't dominate the score of a short text.
SMOOTHING_WORDS = 50
# Maximum number of labelled documents used for training.
MAX_EXAMPLES = 20_000

_STEM_LENGTHS = range(4, 9)
_USES_COUNTED_PER_TEXT = 4
_EXAMPLES_COUNTED_TOGETHER = 5000
# A term's weight is the toxic fraction of its occurrences, after rescaling clean text to be _CLEAN_ODDS times as
# common as toxic text and smoothing with a clean pseudocount of _DOUBT_USES.
_CLEAN_ODDS, _DOUBT_USES, _MIN_WEIGHT = 10, 5, 0.5
# A term is kept only if, in some toxic text, it has at least this fraction of the top term's support.
_MIN_UNCOVERED_SHARE = 0.25
_CURVE_PENALTY, _NEWTON_STEPS = 1e-4, 50
_TERM_COUNTS_SCHEMA = pa.schema(
    {"term": pa.string(), "toxic": pa.int64(), "clean": pa.int64()}
)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and its logistic curve. The default curve reaches 0.7 at about one unit of weight per 150 words."""

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ALLOWED_PHRASES
    intercept: float = -4.0
    slope: float = 60.0


class LexiconMatcher:
    """Finds all terms and exception phrases in one pass over a text."""

    def __init__(self, model: ToxicityModel):
        self._weights = model.weights
        self._fold = TextNormalizer()
        self._automaton = ahocorasick.Automaton()
        # Insert by ascending weight so the highest wins if terms normalize identically. Exceptions map to None.
        terms = sorted(model.weights, key=model.weights.get)
        for phrase, term in [
            *zip(terms, terms),
            *((phrase, None) for phrase in model.exceptions),
        ]:
            pattern = (
                self._fold(phrase).rstrip()
                if phrase.endswith("*")
                else self._fold(phrase)
            )
            if pattern.strip():
                self._automaton.add_word(pattern, (len(pattern), term))
        self._automaton.make_automaton()

    def matches(self, text: str) -> tuple[list[tuple[int, str]], int]:
        """Return (word index, term) for the highest-weighted match starting at each word, and the word count."""
        normalized = self._fold(text)
        hits = self._automaton.iter(normalized) if len(self._automaton) else ()
        # An exception sorts before terms with the same start offset.
        sorted_hits = sorted(
            (end - size + 1, -self._weights.get(term, np.inf), end, term)
            for end, (size, term) in hits
        )
        matches = []
        exception_end = -1
        last_start = -1
        word_index = -1
        for start, _, end, term in sorted_hits:
            if term is None:
                exception_end = max(exception_end, end)
            elif end > exception_end and start > last_start:
                word_index += normalized.count(" ", last_start + 1, start + 1)
                last_start = start
                matches.append((word_index, term))
        return matches, normalized.count(" ") - 1

    def density(self, text: str) -> float:
        matches, word_count = self.matches(text)
        if not matches:
            return 0.0
        positions = np.array([word_index for word_index, _ in matches])
        prefix_sums = np.cumsum([0.0, *(self._weights[term] for _, term in matches)])
        max_window_weight = (
            prefix_sums[np.searchsorted(positions, positions + SEGMENT_WORDS)]
            - prefix_sums[:-1]
        ).max()
        return max(float(max_window_weight), 0.0) / (
            min(word_count, SEGMENT_WORDS) + SMOOTHING_WORDS
        )

    def leading_terms(self, text: str) -> list[str]:
        terms = {term for _, term in self.matches(text)[0]}
        threshold = _MIN_UNCOVERED_SHARE * max(map(self._weights.get, terms), default=0)
        return [term for term in terms if self._weights[term] >= threshold]


def _apply_matcher(
    model: ToxicityModel, method: Callable, return_type: pa.DataType
) -> Column:
    """Apply a method of the model's ``LexiconMatcher`` to each text in an Arrow UDF."""

    def match_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = LexiconMatcher(model)
        for texts in batches:
            yield pa.array(
                [
                    method(matcher, text)
                    for chunk in slice_by_bytes(texts)
                    for text in chunk.to_pylist()
                ],
                return_type,
            )

    return F.arrow_udf(match_batches, from_arrow_type(return_type))(sanitized_text())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``density`` and ``score`` (0 to 1), replacing any existing columns with those names.

    Texts are searched in full regardless of length. Null or empty texts get density 0 and thus the lowest score.
    Scores depend only on the text, so duplicate rows score the same and ids may be null. Empty input returns no rows.
    """
    with_density = docs.withColumn(
        "density", _apply_matcher(model, LexiconMatcher.density, pa.float64())
    )
    return with_density.withColumn(
        "score", 1 / (1 + F.exp(-model.intercept - model.slope * F.sqrt("density")))
    )


def _drop_near_duplicates(examples: DataFrame) -> DataFrame:
    """Drop near-duplicates, which would make every rare word in a heavily duplicated toxic text look toxic."""
    examples = examples.withColumn("words", F.split(F.lower("text"), r"\s+"))
    trigram_hashes = F.expr(
        "transform(words, (word, i) -> xxhash64(word, get(words, i + 1), get(words, i + 2)))"
    )
    # Texts with the same minimum or maximum trigram hash are most likely duplicates.
    signatures = examples.withColumn("phrases", trigram_hashes).select(
        "text",
        "label",
        F.array_min("phrases").alias("smallest"),
        F.array_max("phrases").alias("largest"),
    )
    for hash_col in ("smallest", "largest"):
        signatures = (
            signatures.groupBy("label", hash_col)
            .agg(F.min(F.struct("*")).alias("first"))
            .select("first.*")
        )
    return signatures.select("text", "label")


def _count_terms(examples: Rows) -> Rows:
    """Count word and stem occurrences in each batch's toxic and clean texts, capping word counts per text."""
    normalize = TextNormalizer()
    for batch in batched(examples, _EXAMPLES_COUNTED_TOGETHER):
        words_by_label = (Counter(), Counter())
        terms_by_label = (Counter(), Counter())
        for text, label in batch:
            for word, count in Counter(normalize(text).split()).items():
                words_by_label[label][word] += min(count, _USES_COUNTED_PER_TEXT)
        for word_counts, term_counts in zip(words_by_label, terms_by_label):
            for word, count in word_counts.items():
                for term in (
                    word,
                    *(
                        f"{word[:length]}*"
                        for length in _STEM_LENGTHS
                        if length <= len(word)
                    ),
                ):
                    term_counts[term] += count
        clean, toxic = terms_by_label
        yield from (
            (term, toxic[term], clean[term]) for term in toxic.keys() | clean.keys()
        )


def learn_lexicon(examples: DataFrame, exceptions: Sequence[str]) -> dict[str, float]:
    """Learn weights for words and stems that indicate toxicity, pruning those that only co-occur with stronger ones."""
    counts = map_rows(examples, _count_terms, _TERM_COUNTS_SCHEMA)
    counts = checkpoint(
        counts.groupBy("term").agg(
            F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
        )
    )
    toxic_total, clean_total = counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not (toxic_total and clean_total):
        return {}
    toxic = F.col("toxic")
    clean = F.col("clean") * (_CLEAN_ODDS * toxic_total / clean_total)
    # When a word and its stems have equal counts, the most specific term gets the highest support.
    support = (
        toxic
        - 3 * clean
        - F.when(F.col("term").endswith("*"), 1 / F.length("term")).otherwise(0)
    )
    weighted = counts.select(
        "term",
        (toxic / (toxic + clean + _DOUBT_USES)).alias("weight"),
        support.alias("support"),
    )
    eligible = weighted.where((F.col("weight") >= _MIN_WEIGHT) & (F.col("support") > 0))
    candidates = eligible.orderBy(F.desc("support"), "term").collect()

    support_model = ToxicityModel(
        {row.term: row.support for row in candidates}, exceptions
    )
    top_terms = _apply_matcher(
        support_model, LexiconMatcher.leading_terms, pa.list_(pa.string())
    )
    selected = {
        term
        for (term,) in examples.where("label = 1")
        .select(F.explode_outer(top_terms))
        .distinct()
        .collect()
    }
    return {row.term: row.weight for row in candidates if row.term in selected}


def _fit_curve(densities: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a class-balanced logistic regression on the square root of the density. Return its intercept and slope."""
    # Exclude toxic texts without a match: no curve can detect them, and fitting them would only inflate clean scores.
    is_usable = (densities > 0) | (labels == 0)
    densities = densities[is_usable]
    labels = labels[is_usable]
    scale = np.sqrt(densities[labels == 1]).mean()
    features = np.stack([np.ones(len(labels)), np.sqrt(densities) / scale], axis=1)
    sample_weights = 0.5 / np.bincount(labels)[labels]
    coefficients = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        scores = sigmoid(features @ coefficients)
        gradient = (
            features.T @ (sample_weights * (scores - labels))
            + _CURVE_PENALTY * coefficients
        )
        hessian = (
            features.T * sample_weights * scores * (1 - scores)
        ) @ features + _CURVE_PENALTY * np.eye(2)
        coefficients -= np.linalg.solve(hessian, gradient)
    return float(coefficients[0]), float(coefficients[1] / scale)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    exceptions: Sequence[str] = ALLOWED_PHRASES,
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Fit a lexicon and its logistic curve on a sample of ``labels`` (``doc_id`` and ``label``, where 1 is toxic).

    Null labels and labels without a matching document are ignored. If either class is missing, the lexicon is empty
    and no text scores as toxic. Lexicon size is not capped: it includes every qualifying term in the sample.
    """
    examples = checkpoint(
        _drop_near_duplicates(labelled_sample(docs, labels, max_examples))
    )
    model = ToxicityModel(learn_lexicon(examples, exceptions), exceptions)
    if not model.weights:
        return model
    densities, classes = zip(
        *sorted(score_toxicity(examples, model).select("density", "label").collect())
    )
    intercept, slope = _fit_curve(np.array(densities), np.array(classes))
    return replace(model, intercept=intercept, slope=slope)
