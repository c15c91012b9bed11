"""Feature and label queries for kept products: features use the first 28 days, labels the next 28."""

from pyspark.sql import DataFrame, SparkSession

from launchlens.config import LABEL_COL, LAST_OUTCOME_DAY, PRODUCT_COL, SEED
from launchlens.jobs import datasets
from launchlens.models import preparation
from launchlens.operators import curation, evaluation, sampling, summaries
from launchlens.operators.launch_features import (
    ACTIVITY,
    FEATURES,
    OUTCOMES,
    SENTIMENT,
    STAR_MIX,
    TRENDS,
)
from launchlens.operators.sentiment import truncate_to_scored_text
from launchlens.plans import inputs
from launchlens.reports import labels
from launchlens.runtime import checkpoint, log_summary, new_work_dir
from launchlens.sources.tables import load_reviews


def build_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write, validate and return the 48-column training table built from the curated reviews and product index."""
    reviews = load_reviews(spark, data_dir)
    index = checkpoint(inputs.product_index(spark, data_dir))
    curated = curation.kept_reviews_through_day(
        truncate_to_scored_text(reviews), index, LAST_OUTCOME_DAY
    )
    return datasets.write_model_table(
        curated,
        index,
        inputs.load_scorer(spark, data_dir),
        new_work_dir(spark, "model-table"),
    )


def early_activity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each kept product's early review velocity, rating statistics, helpful votes and verified share."""
    return inputs.rated_products(spark, data_dir).select(PRODUCT_COL, *ACTIVITY)


def early_star_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each kept product's early star rating distribution and polarisation metrics."""
    return inputs.rated_products(spark, data_dir).select(PRODUCT_COL, *STAR_MIX)


def early_trend_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each kept product's per-day rating and sentiment slopes over its first 28 days."""
    return inputs.labelled_products(spark, data_dir).select(PRODUCT_COL, *TRENDS)


def early_sentiment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each kept product's early sentiment mean, standard deviation, percentiles and polarity shares."""
    return inputs.labelled_products(spark, data_dir).select(PRODUCT_COL, *SENTIMENT)


def success_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label kept products. Success requires outcome-window reviews averaging above 3.5 and near the early rating."""
    return inputs.rated_products(spark, data_dir).select(PRODUCT_COL, *OUTCOMES)


def model_table_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each feature and outcome column to show what needs imputation for training."""
    products = inputs.labelled_products(spark, data_dir).select(*FEATURES, *OUTCOMES)
    return summaries.null_profile(products).drop("empty_count")


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class balance of the success, traction and stability labels."""
    return labels.class_balance(inputs.rated_products(spark, data_dir))


def label_prevalence_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traction and success rates by launch year and eligibility threshold."""
    return labels.prevalence_by_cohort(inputs.rated_products(spark, data_dir))


def future_traction_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build histograms of outcome-window review counts for kept products, overall and for low counts."""
    return labels.traction_histograms(
        inputs.product_index(spark, data_dir).filter("keep_product")
    )


def stratified_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Split kept products 60/20/20, stratified by label, and log each split's success rate."""
    labelled = checkpoint(
        inputs.rated_products(spark, data_dir).select(PRODUCT_COL, LABEL_COL)
    )
    split_products = sampling.with_split(labelled, sampling.TRAIN_VALIDATION_TEST, seed)
    log_summary("success_rates", evaluation.success_rates(split_products, "split"))
    return split_products


def standardised_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and standardise the activity features using statistics from the training cohorts only."""
    products = preparation.with_cohort_split(inputs.rated_products(spark, data_dir))
    return preparation.standardised_values(
        checkpoint(products.select(PRODUCT_COL, "split", *ACTIVITY)), ACTIVITY
    )
