"""Queries evaluating individual early signals as predictors of success. A trained model must beat these baselines."""

from pyspark.sql import DataFrame, SparkSession

from launchlens.functions.numeric import flag
from launchlens.operators import evaluation, statistics
from launchlens.plans import inputs
from launchlens.reports import labels
from launchlens.sources.tables import load_reviews

RULE_THRESHOLDS = (0.4, 0.5, 0.6, 0.7, 0.8)
CHOSEN_THRESHOLD = 0.6


def sentiment_by_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-number summary of early sentiment for each success label."""
    return labels.sentiment_by_success(inputs.labelled_products(spark, data_dir))


def sentiment_rank_sum_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether early sentiment differs significantly between successful and other products."""
    return statistics.rank_sum_test(
        inputs.labelled_products(spark, data_dir), labels.mean_sentiment()
    )


def rating_sentiment_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products by early rating (half-star buckets) and sentiment polarity, to show where text adds signal."""
    return labels.rating_sentiment_grid(inputs.labelled_products(spark, data_dir))


def sentiment_rule_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the precision and recall of predicting success from high early sentiment at five thresholds."""
    products = inputs.labelled_products(spark, data_dir)
    return evaluation.threshold_sweep(
        products, labels.mean_sentiment(), RULE_THRESHOLDS
    )


def rule_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full classification report for the sentiment rule at ``CHOSEN_THRESHOLD``."""
    prediction = flag(labels.mean_sentiment() > CHOSEN_THRESHOLD)
    return evaluation.classification_report(
        inputs.labelled_products(spark, data_dir), prediction
    )


def ranking_metrics_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return precision, recall and lift at k when ranking by early rating and by early review volume."""
    return labels.signal_metrics_at_k(inputs.rated_products(spark, data_dir))


def ranking_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average precision and ROC-AUC when ranking by early rating and by early review volume."""
    return labels.signal_auc_metrics(inputs.rated_products(spark, data_dir))


def title_sentiment_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how well early sentiment predicts success with and without the review title."""
    return labels.title_comparison(
        load_reviews(spark, data_dir), inputs.load_scorer(spark, data_dir)
    )
