"""Quality filtering by weak supervision, using only built-in DataFrame functions.

Each rule votes for a document, against it, or abstains. No labels are needed: expectation-maximisation estimates each
rule's accuracy from the agreement between rules (Dawid and Skene, 1979; Ratner et al., 2016). A document is kept if
it is probably good given all its votes, so one unreliable rule can't remove it.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchlens.functions.numeric import aliased_columns
from launchlens.llm.corpus import row_key, sanitized_text
from launchlens.runtime import checkpoint, checkpoint_to_parquet

WORD = r"[^\x20\x09-\x0D]+"
# Documents that are too short to score or mostly repetition are dropped regardless of the votes.
BASE_FAILURE = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"


class Rule(NamedTuple):
    """SQL predicates on the columns of ``text_counts``. The rule abstains when neither is true."""

    good: str
    bad: str


RULES = {
    "symbols": Rule(good="n_symbols < 0.02 * n_words", bad="n_symbols > 0.1 * n_words"),
    "letterless_words": Rule(
        good="n_letterless < 0.1 * n_words", bad="n_letterless > 0.2 * n_words"
    ),
    "shouting": Rule(
        good="n_shouted < 0.05 * n_words", bad="n_shouted > 0.3 * n_words"
    ),
    "punctuation_runs": Rule(
        good="n_mark_runs < 0.01 * n_words", bad="n_mark_runs > 0.1 * n_words"
    ),
    "function_words": Rule(
        good="n_short_words > 0.15 * n_words", bad="n_short_words < 0.08 * n_words"
    ),
    "sentences": Rule(
        good="n_sentences * 60 > n_words", bad="(n_sentences + 1) * 120 < n_words"
    ),
    "duplicate_lines": Rule(
        good="n_dup_lines = 0 AND n_lines > 2", bad="n_dup_lines > 0.4 * n_lines"
    ),
    "repeated_phrases": Rule(
        good="n_repeat_words < 0.2 * n_words", bad="n_repeat_words > 0.5 * n_words"
    ),
    "vocabulary": Rule(
        good="n_distinct_words > 5 * sqrt(n_words)",
        bad="n_distinct_words < 2.5 * sqrt(n_words)",
    ),
}
# The label model is fitted on counts per vote combination, and there are up to 3 ** len(rules) combinations.
MAX_RULES = 12

# Priors for the label model, and their strength as a pseudocount of documents.
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ACCURACY_ON_GOOD = 0.95
_PRIOR_ACCURACY_ON_BAD = 0.5
_PRIOR_DOCUMENTS = 10
_MAX_ITERATIONS, _TOLERANCE = 500, 1e-9


def text_counts(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with the count columns used by the rules. Counts are computed per row, without a shuffle.

    ``n_repeat_words`` counts the words covered by trigrams that occur more than once in the text, and
    ``n_dup_lines`` counts the non-blank lines that duplicate an earlier line.
    """

    def count_matches(pattern: str) -> Column:
        return F.regexp_count("text", F.lit(pattern))

    # Sort packed longs (trigram hash, then position) to find candidate repeats cheaply, then verify by comparing words.
    steps = {
        "words": F.regexp_extract_all("text", F.lit(WORD), 0),
        "lines": F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD)),
        "hashed": F.expr(
            "sort_array(transform(slice(words, 1, greatest(size(words) - 2, 0)),"
            " (word, i) -> shiftleft(xxhash64(word, words[i + 1], words[i + 2]), 32) | i))"
        ),
        "suspects": F.expr(
            "transform(filter(hashed, (entry, i) -> shiftright(entry ^ get(hashed, i - 1), 32) = 0"
            " OR shiftright(entry ^ get(hashed, i + 1), 32) = 0), entry -> int(entry & 4294967295))"
        ),
        "windows": F.expr(
            "sort_array(transform(suspects,"
            " i -> struct(concat_ws(' ', words[i], words[i + 1], words[i + 2]) AS phrase, i AS start)))"
        ),
        "repeated": F.expr(
            "filter(windows, (one, i) -> one.phrase IN (get(windows, i - 1).phrase, get(windows, i + 1).phrase))"
        ),
    }
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.expr(
            "size(array_distinct(flatten(transform(repeated, one -> sequence(one.start, one.start + 2)))))"
        ),
        "n_lines": F.size("lines"),
        "n_distinct_words": F.size(F.array_distinct("words")),
        "n_short_words": count_matches(r" \p{L}{1,3}+(?=[ ,])"),
        "n_letterless": count_matches(r"\s[^\s\p{L}]++(?!\S)"),
        "n_shouted": count_matches(r" \p{Lu}{2}"),
        "n_mark_runs": count_matches(r"[!?#*$%&|<>]{2,}"),
        "n_sentences": count_matches(r"[.?!](?<![?!].)(?!\S)"),
    }
    passthrough_cols = [name for name in texts.columns if name != "text"]
    for name, step in steps.items():
        texts = texts.withColumn(name, step)
    return texts.select(
        *passthrough_cols,
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )


def votes(rules: Mapping[str, Rule]) -> Column:
    """Return a struct of each rule's vote: 1 for good, -1 for bad and 0 to abstain."""
    cases = {
        name: f"CASE WHEN {rule.bad} THEN -1 WHEN {rule.good} THEN 1 ELSE 0 END"
        for name, rule in rules.items()
    }
    return F.struct(*aliased_columns(**cases))


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents, and each rule's accuracy on good and bad documents, excluding abstentions."""

    rules: tuple[str, ...]
    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds of being good, and the weights added by each rule's positive and negative votes.

        A rule that does no better than chance is ignored rather than inverted.
        """
        pos_weights = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        neg_weights = np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad)
        return (
            float(np.log(self.good_share / (1 - self.good_share))),
            pos_weights.clip(min=0),
            neg_weights.clip(max=0),
        )

    def posterior(self, votes_col: Column) -> Column:
        """Return the probability that a document is good given its votes."""
        prior, pos_weights, neg_weights = self.log_odds()
        logit = F.lit(prior)
        for name, pos_weight, neg_weight in zip(
            self.rules, pos_weights.tolist(), neg_weights.tolist()
        ):
            logit += (
                F.when(votes_col[name] > 0, pos_weight)
                .when(votes_col[name] < 0, neg_weight)
                .otherwise(0.0)
            )
        return 1 / (1 + F.exp(-logit))


def fit_label_model(votes_df: DataFrame) -> LabelModel:
    """Estimate the rules' accuracies from the ``votes`` of all documents. Empty input returns the priors."""
    rules = tuple(votes_df.schema["votes"].dataType.names)
    if len(rules) > MAX_RULES:
        raise ValueError(f"At most {MAX_RULES} rules can vote, not {len(rules)}.")
    vote_counts = sorted(votes_df.select("votes.*").groupBy(*rules).count().collect())
    vote_counts = np.array(vote_counts, float).reshape(-1, len(rules) + 1)
    pos_votes = vote_counts[:, :-1] > 0
    neg_votes = vote_counts[:, :-1] < 0
    doc_counts = vote_counts[:, -1]

    def smooth_ratio(count, total, prior: float):
        return (count + _PRIOR_DOCUMENTS * prior) / (total + _PRIOR_DOCUMENTS)

    good_counts = bad_counts = np.zeros_like(doc_counts)
    for _ in range(_MAX_ITERATIONS):
        model = LabelModel(
            rules,
            smooth_ratio(
                good_counts.sum(),
                good_counts.sum() + bad_counts.sum(),
                _PRIOR_GOOD_SHARE,
            ),
            smooth_ratio(
                good_counts @ pos_votes,
                good_counts @ (pos_votes | neg_votes),
                _PRIOR_ACCURACY_ON_GOOD,
            ),
            smooth_ratio(
                bad_counts @ neg_votes,
                bad_counts @ (pos_votes | neg_votes),
                _PRIOR_ACCURACY_ON_BAD,
            ),
        )
        prior, pos_weights, neg_weights = model.log_odds()
        expected_good = doc_counts / (
            1 + np.exp(-(prior + pos_votes @ pos_weights + neg_votes @ neg_weights))
        )
        if np.allclose(expected_good, good_counts, rtol=_TOLERANCE, atol=0):
            break
        good_counts = expected_good
        bad_counts = doc_counts - expected_good
    return model


def _with_votes(counts: DataFrame, rules: Mapping[str, Rule]) -> DataFrame:
    return counts.withColumns(
        {"votes": votes(rules), "base_failed": F.expr(BASE_FAILURE)}
    )


def _with_decisions(votes_df: DataFrame, threshold: float) -> DataFrame:
    quality = fit_label_model(votes_df).posterior(F.col("votes"))
    return votes_df.withColumns(
        {"quality": quality, "kept": ~F.col("base_failed") & (quality >= threshold)}
    )


def score_quality(
    docs: DataFrame, rules: Mapping[str, Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``row_key``, counts, ``votes``, posterior ``quality``, ``base_failed`` and ``kept`` per row.

    Null text is treated as empty and fails the base check. Texts are counted in full regardless of length. Duplicate
    rows and rows with null ids are scored like any other, and each contributes to the model. The threshold is
    inclusive. Empty input returns no rows, and other columns are ignored.
    """
    counts = checkpoint(
        text_counts(docs.select("doc_id", row_key(), sanitized_text().alias("text")))
    )
    return _with_decisions(_with_votes(counts, rules), threshold)


def drop_low_quality(
    docs: DataFrame, rules: Mapping[str, Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as ``kept``, with all their columns.

    Each row is checkpointed with its votes. The model reads only the votes, and its decision is applied as a filter
    on the checkpoint, so no text is shuffled or processed twice.
    """
    votes_df = _with_votes(
        text_counts(
            docs.select(F.struct("*").alias("row"), sanitized_text().alias("text"))
        ),
        rules,
    )
    checkpointed = checkpoint_to_parquet(
        votes_df.selectExpr(
            "votes", "base_failed", "if(base_failed, NULL, row) AS row"
        ),
        "votes",
    )
    return _with_decisions(checkpointed, threshold).filter("kept").select("row.*")
