"""Queries for review-level sentiment and for choosing which part of a review to score."""

from pyspark.sql import DataFrame, SparkSession

from launchlens.config import PRODUCT_COL
from launchlens.functions.text import polarity, sentiment_input_text
from launchlens.operators import curation
from launchlens.operators.sentiment import truncate_to_scored_text
from launchlens.plans import inputs
from launchlens.reports import review_text
from launchlens.sources.tables import load_informal_reviews, load_reviews

_REVIEW = (PRODUCT_COL, "user_id", "timestamp")


def sentiment_input_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each review's title with the head of its body, the tail, and a mix of both."""
    texts = review_text.with_input_texts(load_reviews(spark, data_dir))
    return texts.select(*_REVIEW, "head_text", "tail_text", "mixed_text")


def review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each review's sentiment from -1 to 1, handling negation, intensifiers, contrast and exclamation marks."""
    scored = inputs.load_scorer(spark, data_dir).score_reviews(
        load_reviews(spark, data_dir)
    )
    return scored.select(*_REVIEW, "sentiment", "polarity")


def review_sentiment_full_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each review with additional rules for capitals, question marks, idioms, emoticons and special negations.

    ``sentiment`` uses the standard input and is comparable with ``review_sentiment``; ``whole_text_sentiment``
    uses the title and full body. Emoticons, emoji and idioms are loaded from sentiment_extras in ``data_dir``.
    """
    scorer = inputs.load_scorer(spark, data_dir, full_rules=True)
    scored = review_text.with_standard_and_full_text_scores(
        load_reviews(spark, data_dir), scorer
    )
    return scored.select(*_REVIEW, "sentiment", "polarity", "whole_text_sentiment")


def informal_review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each mobile app post with both the full and core rules. The core rules ignore emoji and idioms."""
    posts = inputs.load_scorer(spark, data_dir, full_rules=True).score_reviews(
        load_informal_reviews(spark, data_dir)
    )
    scored = inputs.load_scorer(spark, data_dir).score(
        posts, core_sentiment=sentiment_input_text()
    )
    core_polarity = polarity("core_sentiment").alias("core_polarity")
    return scored.select(
        "post_id",
        PRODUCT_COL,
        "rating",
        "sentiment",
        "polarity",
        "core_sentiment",
        core_polarity,
    )


def sentiment_truncation_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rank correlations between truncated and full-text sentiment scores of early reviews."""
    early_reviews = curation.early_reviews(load_reviews(spark, data_dir))
    return review_text.truncation_study(
        early_reviews, inputs.load_scorer(spark, data_dir)
    )


def _scored_early_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    early_reviews = curation.early_reviews(
        truncate_to_scored_text(load_reviews(spark, data_dir))
    )
    return inputs.load_scorer(spark, data_dir).score_reviews(early_reviews)


def sentiment_rating_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count early reviews whose sentiment polarity contradicts their star rating."""
    return review_text.rating_mismatches(_scored_early_reviews(spark, data_dir))


def sentiment_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of positive, neutral and negative early reviews for each rating."""
    return review_text.polarity_by_rating(_scored_early_reviews(spark, data_dir))


def early_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 5,000 early reviews for manual inspection and text analysis."""
    return review_text.sample_early_reviews(load_reviews(spark, data_dir))
