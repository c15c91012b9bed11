"""Intermediate tables shared by multiple queries, built from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from launchlens.operators import curation, launch_features
from launchlens.operators.sentiment import SentimentScorer
from launchlens.runtime import checkpoint
from launchlens.sources.tables import load_extras, load_lexicon, load_reviews


def load_scorer(
    spark: SparkSession, data_dir: str, full_rules: bool = False
) -> SentimentScorer:
    """Build a sentiment scorer from the lexicon in ``data_dir``; ``full_rules`` adds emoticons, emoji and idioms."""
    extras = load_extras(spark, data_dir) if full_rules else None
    return SentimentScorer(load_lexicon(spark, data_dir), full_rules, extras)


def product_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reviewed product with its launch date, review counts per window and ``keep_product`` flag."""
    return curation.product_index(load_reviews(spark, data_dir))


def rated_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return kept products with their labels and non-text features."""
    return launch_features.rating_features(load_reviews(spark, data_dir))


def labelled_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return kept products with their labels and all features."""
    return launch_features.labelled_products(
        load_reviews(spark, data_dir), load_scorer(spark, data_dir)
    )


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``labelled_products``, checkpointed because training makes multiple passes over it."""
    return checkpoint(labelled_products(spark, data_dir))
