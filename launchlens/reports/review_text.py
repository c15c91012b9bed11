"""Review-level sentiment reports: agreement with ratings and the effect of text truncation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchlens.config import PRODUCT_COL, SEED, VARIANT_COL
from launchlens.functions import text
from launchlens.functions.numeric import aliased_columns, percent
from launchlens.operators import curation, sampling, statistics, summaries
from launchlens.operators.sentiment import SentimentScorer, contradictions
from launchlens.runtime import checkpoint, repartition_small_input

SAMPLE_SIZE = 5_000
# Body prefix lengths to compare, followed by the prefix and suffix lengths of the mixed input.
HEAD_CHARS = (300, 500, 800)
MIXED_HEAD_CHARS, MIXED_TAIL_CHARS = 250, 300


def _head_and_tail() -> tuple[Column, Column]:
    return text.head("text", MIXED_HEAD_CHARS), text.tail("text", MIXED_TAIL_CHARS)


def with_input_texts(reviews: DataFrame) -> DataFrame:
    """Add trimmed text columns that concatenate the title with the body's head, its tail, and both."""
    texts = {
        "head_text": text.trimmed_sentences("title", text.head("text", HEAD_CHARS[0])),
        "tail_text": text.trimmed_sentences("title", text.tail("text")),
        "mixed_text": text.trimmed_sentences(
            "title", text.trimmed_sentences(*_head_and_tail())
        ),
    }
    return repartition_small_input(reviews, passes=len(texts)).withColumns(texts)


def _truncated_text_or_null(max_chars: int, truncated_body: Column) -> Column:
    """Return the title and truncated body, or null if the body fits in ``max_chars`` and needs no rescoring."""
    return F.when(
        text.may_exceed("text", max_chars), text.sentences("title", truncated_body)
    )


def _score_with_fallback(
    max_chars: int, truncated_score_col: str, full_score_col: str
) -> Column:
    """Return the score of a ``_truncated_text_or_null`` text, or the full-text score if it wasn't truncated."""
    return F.when(
        text.may_exceed("text", max_chars), F.col(truncated_score_col)
    ).otherwise(F.col(full_score_col))


def with_standard_and_full_text_scores(
    reviews: DataFrame, scorer: SentimentScorer
) -> DataFrame:
    """Add sentiment and polarity for the standard input, and whole_text_sentiment for the title and full body."""
    scored = scorer.score(
        reviews,
        whole_text_sentiment=text.sentences("title", "text"),
        sentiment=_truncated_text_or_null(text.TAIL_CHARS, text.tail("text")),
    )
    sentiment = _score_with_fallback(
        text.TAIL_CHARS, "sentiment", "whole_text_sentiment"
    )
    return scored.withColumns(
        {"sentiment": sentiment, "polarity": text.polarity(sentiment)}
    )


def truncation_study(reviews: DataFrame, scorer: SentimentScorer) -> DataFrame:
    """Return the Spearman correlation of sentiment scores for each ordered pair of seven truncation strategies."""
    truncations = {
        f"first_{max_chars}": (max_chars, text.head("text", max_chars))
        for max_chars in HEAD_CHARS
    }
    truncations[f"last_{text.TAIL_CHARS}"] = (text.TAIL_CHARS, text.tail("text"))
    base_inputs = {
        "title_only": F.col("title"),
        "mixed": text.sentences("title", *_head_and_tail()),
        "full": text.sentences("title", "text"),
    }
    scored = scorer.score(
        reviews,
        **base_inputs,
        **{name: _truncated_text_or_null(*spec) for name, spec in truncations.items()},
    )
    scores = scored.select(
        *base_inputs,
        *(
            _score_with_fallback(max_chars, name, "full").alias(name)
            for name, (max_chars, _) in truncations.items()
        ),
    )
    return statistics.spearman_matrix(scores, scores.columns).toDF(
        "input_a", "input_b", "review_count", "spearman"
    )


def rating_mismatches(scored: DataFrame) -> DataFrame:
    """Return the count and percentage of scored reviews for each type of sentiment-rating mismatch."""

    def build_metrics(is_mismatch: Column) -> list[Column]:
        return aliased_columns(
            review_count=F.count_if(is_mismatch),
            pct_of_early=percent(F.count_if(is_mismatch), F.count("*")),
        )

    return summaries.segment_report(scored, "mismatch", contradictions(), build_metrics)


def polarity_by_rating(scored: DataFrame) -> DataFrame:
    """Return the percentages of positive, neutral and negative reviews for each rating."""
    pct_exprs = {
        f"pct_{polarity}": f"100 * count_if(polarity = '{polarity}') / count(*)"
        for polarity in ("positive", "neutral", "negative")
    }
    return (
        scored.filter("rating IS NOT NULL")
        .groupBy("rating")
        .agg(*aliased_columns(review_count="count(*)", **pct_exprs))
    )


def sample_early_reviews(
    reviews: DataFrame, size: int = SAMPLE_SIZE, seed: int = SEED
) -> DataFrame:
    """Return a reproducible random sample of the retained products' early reviews. Expects raw reviews.

    Sampling runs on IDs and text hashes, and text is joined back only for the sampled rows.
    """
    id_cols = [PRODUCT_COL, VARIANT_COL, "user_id", "timestamp"]
    join_keys = [*id_cols, "text_hash"]
    # xxhash64 skips nulls, so include a null flag to distinguish title-only from body-only reviews.
    hashed = reviews.select(
        *id_cols,
        "title",
        "text",
        F.xxhash64(F.isnull("title"), "title", "text").alias("text_hash"),
    )
    population = curation.early_reviews(hashed).select(*join_keys, "day_from_launch")
    sampled = checkpoint(sampling.sample_rows(population, size, seed))
    # Safe to broadcast: the sample has at most `size` rows.
    texts = hashed.join(F.broadcast(sampled), join_keys, "semi").distinct()
    return texts.join(sampled, join_keys).drop("text_hash")
