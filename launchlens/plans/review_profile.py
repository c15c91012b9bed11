"""Queries that profile the raw reviews: ratings, titles, reviewers, helpful votes and activity over time."""

from pyspark.sql import DataFrame, SparkSession

from launchlens.config import PRODUCT_COL
from launchlens.operators import summaries, timeline
from launchlens.reports import activity, helpfulness, ratings
from launchlens.sources.tables import load_pages, load_reviews

HISTORY_COLUMNS = (
    "parent_asin",
    "asin",
    "user_id",
    "review_time",
    "day_from_launch",
    "rating",
    "title",
    "text",
    "helpful_vote",
    "verified_purchase",
)


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and empty values in each column of the review and product metadata tables."""
    return summaries.null_profiles(
        reviews=load_reviews(spark, data_dir), product_meta=load_pages(spark, data_dir)
    )


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share and cumulative share of each rating, flagging invalid star values."""
    return ratings.distribution(load_reviews(spark, data_dir))


def rating_by_verified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare review counts and ratings for verified and unverified purchases."""
    return ratings.ratings_by_verified_purchase(load_reviews(spark, data_dir))


def title_star_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count titles that consist only of a star rating, and how often they differ from the actual rating."""
    return ratings.title_mismatches(load_reviews(spark, data_dir))


def one_star_title_contradictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews whose title contains 'one star' but whose rating is not 1."""
    return ratings.title_contradictions(load_reviews(spark, data_dir), stars=1)


def one_star_title_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the ratings of reviews with 'one star' titles to assess title reliability."""
    return ratings.ratings_for_star_titles(load_reviews(spark, data_dir), stars=1)


def yearly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews, product launches and variant launches per year, with the date range covered."""
    return activity.summarise_by_year(load_reviews(spark, data_dir))


def approx_yearly_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users, products and variants per year and overall, avoiding expensive exact counts."""
    return activity.estimate_distinct_counts(load_reviews(spark, data_dir))


def approx_review_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of helpful votes, review length and days since launch across all reviews."""
    return activity.review_quantiles(load_reviews(spark, data_dir))


def reviewer_activity_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket users by review count to show how concentrated review activity is."""
    return activity.user_activity_distribution(load_reviews(spark, data_dir))


def top_reviewer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the activity and rating patterns of the 25 most active users to assess spam or bias risk."""
    return activity.top_users(load_reviews(spark, data_dir))


def chosen_reviewer_profile(
    spark: SparkSession, data_dir: str, user_id: str | None = None
) -> DataFrame:
    """Profile one user's ratings and repeat reviews, defaulting to the most active user."""
    reviews = load_reviews(spark, data_dir)
    return activity.user_profile(
        reviews,
        (
            activity.get_most_reviewed_key(reviews, "user_id")
            if user_id is None
            else user_id
        ),
    )


def product_review_lookup(
    spark: SparkSession, data_dir: str, product: str | None = None
) -> DataFrame:
    """Return a product's full review history, defaulting to the most reviewed product."""
    reviews = load_reviews(spark, data_dir)
    product_id = (
        activity.get_most_reviewed_key(reviews, PRODUCT_COL)
        if product is None
        else product
    )
    return timeline.product_history(reviews, product_id).select(*HISTORY_COLUMNS)


def helpful_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise helpful votes by review rating."""
    return helpfulness.votes_by_rating(load_reviews(spark, data_dir))


def helpful_vote_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share and cumulative share of reviews for each helpful vote count."""
    return helpfulness.vote_counts(load_reviews(spark, data_dir))


def helpful_vote_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the sparse, heavy-tailed distribution of helpful votes with exact percentiles."""
    return helpfulness.vote_summary(load_reviews(spark, data_dir))


def helpful_vote_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build separate helpful vote histograms for the bulk of the reviews and the long tail."""
    return helpfulness.vote_histograms(load_reviews(spark, data_dir))


def helpful_age_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate helpful votes with review age to check for temporal leakage into early features."""
    return helpfulness.age_correlation(load_reviews(spark, data_dir))


def helpful_by_review_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise helpful votes by review age."""
    return helpfulness.votes_by_age(load_reviews(spark, data_dir))
