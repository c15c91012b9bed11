"""Queries for the 90-day variant study and the analyses used to choose its window and tiers."""

from pyspark.sql import DataFrame, SparkSession

from launchlens.config import VARIANT_COL
from launchlens.jobs import datasets
from launchlens.operators import variants
from launchlens.plans import inputs
from launchlens.reports import variant_study
from launchlens.runtime import new_work_dir
from launchlens.sources.tables import load_pages, load_reviews

MERGED_COLUMNS = (
    "asin",
    "label",
    "total_reviews_90d",
    "avg_rating",
    "std_rating",
    "std_sentiment",
    "avg_days_between_reviews",
    "std_review_length",
    "main_category",
    "store_group",
    "lifetime_avg_rating",
    "rating_early_vs_lifetime",
    "lg_lifetime_reviews",
    "review_growth_rate",
)


def build_variant_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write, validate and return one labelled row of velocity, rating, trust and text features per variant."""
    reviews = load_reviews(spark, data_dir)
    scorer = inputs.load_scorer(spark, data_dir)
    return datasets.write_variant_dataset(
        reviews, scorer, new_work_dir(spark, "variants")
    )


def build_merged_variant_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the variant dataset with nulls imputed and product page features joined; return the affected columns."""
    dataset = variants.variant_dataset(
        load_reviews(spark, data_dir), inputs.load_scorer(spark, data_dir)
    )
    merged = datasets.write_merged_variant_dataset(
        dataset, load_pages(spark, data_dir), new_work_dir(spark, "variants")
    )
    return merged.select(*MERGED_COLUMNS)


def variant_velocity_90d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute review velocity and momentum over each variant's first 90 days."""
    window_reviews = variants.window_reviews(load_reviews(spark, data_dir))
    return window_reviews.groupBy(VARIANT_COL).agg(*variants.velocity_features())


def variant_rating_profile_90d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise ratings, star distribution and verified purchases over each variant's first 90 days."""
    window_reviews = variants.window_reviews(load_reviews(spark, data_dir))
    return window_reviews.groupBy(VARIANT_COL).agg(*variants.rating_features())


def variant_text_features_90d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute review length and sentiment features over each variant's first 90 days."""
    window_reviews = variants.with_window_text_metrics(
        load_reviews(spark, data_dir), inputs.load_scorer(spark, data_dir)
    )
    return window_reviews.groupBy(VARIANT_COL).agg(*variants.text_features())


def _window_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return variants.window_ratings(load_reviews(spark, data_dir))


def variant_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of variants by 90-day review count, used to choose tier boundaries."""
    return variant_study.count_distribution(_window_ratings(spark, data_dir))


def variant_success_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each variant as a mass-market success, a niche success or unsuccessful."""
    return variants.with_success_tiers(
        _window_ratings(spark, data_dir), "review_count_90d"
    )


def success_tier_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return variant success counts and rates, per tier and overall."""
    return variant_study.tier_breakdown(_window_ratings(spark, data_dir))


def engagement_tier_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return upper percentiles of the mean rating for high-engagement, low-engagement and single-review variants."""
    return variant_study.tier_percentiles(_window_ratings(spark, data_dir))


def rating_stabilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise mean ratings by review count bracket, to find where perfect scores stop being common."""
    return variant_study.ratings_by_count_bracket(_window_ratings(spark, data_dir))


def launch_window_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of all reviews by time since variant launch."""
    return variant_study.reviews_by_period(load_reviews(spark, data_dir))


def established_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the study population: share of all reviews, date ranges and detailed-review length threshold."""
    return variant_study.population_summary(load_reviews(spark, data_dir))


def variant_review_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lifetime rating, helpful vote and verified purchase statistics per variant."""
    return variants.lifetime_stats(load_reviews(spark, data_dir))


def helpful_engagement_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the ratings of variants above and below one helpful vote per rating."""
    return variant_study.engagement_split(variant_review_stats(spark, data_dir))


def variant_stat_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate variant statistics to show whether helpful votes track quality or only review count."""
    return variant_study.stat_correlations(variant_review_stats(spark, data_dir))
