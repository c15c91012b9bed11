"""Features and labels for the 90-day study of product variants, such as sizes and shades.

Unlike the 28-day product study, it counts days as whole 24-hour periods since the variant's first review,
scores untruncated review text, and derives labels and features from the same window.
"""

import calendar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchlens.config import (
    LAST_VARIANT_DAY,
    PRODUCT_COL,
    STARS,
    TOLERANCE,
    VARIANT_COL,
    VariantRules,
)
from launchlens.functions import text
from launchlens.functions.epoch import elapsed_days
from launchlens.functions.numeric import (
    flag,
    aliased_columns,
    nan_to_null,
    divide_half_even,
    range_conditions,
)
from launchlens.operators.joins import Lookup
from launchlens.operators.ordering import describe, medians
from launchlens.operators.pages import Vocabulary
from launchlens.operators.sentiment import SentimentScorer
from launchlens.runtime import checkpoint
from launchlens.sources.parquet import nullify_nan_ratings

PERIODS = {
    "week1_reviews": (0, 7),
    "week2_4_reviews": (8, 30),
    "month2_reviews": (31, 60),
    "month3_reviews": (61, LAST_VARIANT_DAY),
}
WEEKS = 13
DETAILED_REVIEW_CHARS = 260
STRONG_SENTIMENT = 0.5


def lifetime_stats(reviews: DataFrame) -> DataFrame:
    """Aggregate each variant's ratings, helpful votes and verified purchases over all its reviews."""
    stats = aliased_columns(
        row_count="count(*)",
        review_count="count(rating)",
        rating_mean="avg(rating)",
        rating_min="min(rating)",
        rating_max="max(rating)",
        rating_std="stddev_samp(rating)",
        rating_range="max(rating) - min(rating)",
        helpful_total="sum(helpful_vote)",
        helpful_max="max(helpful_vote)",
        helpful_avg="avg(helpful_vote)",
        helpful_ratio="try_divide(sum(helpful_vote), count(rating))",
        verified_count="count_if(verified_purchase)",
        verified_mean="count_if(verified_purchase) / count(*)",
    )
    return nullify_nan_ratings(reviews).groupBy(VARIANT_COL).agg(*stats)


def variant_launches(reviews: DataFrame) -> DataFrame:
    """Return the timestamp of each variant's first review as launch_millis."""
    return reviews.groupBy(VARIANT_COL).agg(F.min("timestamp").alias("launch_millis"))


def is_established(
    rules: VariantRules = VariantRules(), millis_col: str = "launch_millis"
) -> Column:
    """Return whether the timestamp is in or after ``rules.first_launch_year``. Earlier years have sparse data."""
    return (
        F.col(millis_col)
        >= calendar.timegm((rules.first_launch_year, 1, 1, 0, 0, 0)) * 1_000
    )


def variant_day() -> Column:
    """Return the number of whole 24-hour periods from launch_millis to the review's timestamp."""
    return elapsed_days("launch_millis", "timestamp")


def window_reviews(
    reviews: DataFrame, rules: VariantRules = VariantRules()
) -> DataFrame:
    """Return reviews from days 0 to 90 of variants passing ``is_established``, with launch_millis and ``day``."""
    launch_lookup = Lookup(
        variant_launches(reviews).filter(is_established(rules)), VARIANT_COL
    )
    # No review predates its variant's launch, so the year filter can also be pushed down to the review scan.
    recent_reviews = nullify_nan_ratings(reviews).filter(
        is_established(rules, "timestamp")
    )
    reviews_in_window = launch_lookup.join_where(
        recent_reviews, variant_day() <= LAST_VARIANT_DAY
    )
    return reviews_in_window.withColumn("day", variant_day())


def first_product() -> Column:
    """Return an aggregate for the product ID on a variant's first review. Some variants appear under two products."""
    return F.expr(
        f"min({PRODUCT_COL}) FILTER (WHERE timestamp = launch_millis) AS {PRODUCT_COL}"
    )


def velocity_features() -> list[Column]:
    """Return review velocity and momentum aggregates over ``window_reviews``."""
    total = F.count("*")
    period_counts = {
        name: F.count_if(condition)
        for name, condition in range_conditions("day", PERIODS).items()
    }
    return aliased_columns(
        total_reviews_90d=total,
        **period_counts,
        momentum_shift=period_counts["week2_4_reviews"]
        - period_counts["week1_reviews"],
        reviews_per_week=divide_half_even(total, F.lit(WEEKS), 2),
        early_momentum_pct=divide_half_even(
            period_counts["week1_reviews"] * 100, total, 2
        ),
        # The gaps between consecutive reviews sum to max(day) - min(day), so no sort is needed.
        avg_days_between_reviews="try_divide(max(day) - min(day), count(*) - 1)",
    )


def rating_features() -> list[Column]:
    """Return rating, star distribution and verified purchase aggregates over ``window_reviews``."""
    valid_rating_count = f"count_if(rating IN {STARS})"
    return aliased_columns(
        avg_rating="avg(rating)",
        std_rating="stddev_samp(rating)",
        min_rating="min(rating)",
        max_rating="max(rating)",
        # The aggregation buffer holds only one count per distinct rating.
        median_rating="median(rating)",
        **{f"count_{star}_star": f"count_if(rating = {star})" for star in STARS},
        **{
            f"pct_{star}_star": f"try_divide(100 * count_if(rating = {star}), {valid_rating_count})"
            for star in STARS
        },
        total_reviews="count(*)",
        verified_purchase_count="count_if(verified_purchase)",
        verified_purchase_mean="count_if(verified_purchase) / count(*)",
        pct_verified_purchase="100 * count_if(verified_purchase) / count(*)",
    )


def with_window_text_metrics(
    reviews: DataFrame, scorer: SentimentScorer, rules: VariantRules = VariantRules()
) -> DataFrame:
    """Return ``window_reviews`` with the sentiment, length and word count of each review's full text."""
    scored = scorer.score_and_count(
        window_reviews(reviews, rules), text.full_review_text()
    )
    return scored.withColumn("chars", text.review_length())


def text_features() -> list[Column]:
    """Return review length and sentiment aggregates over ``with_window_text_metrics``."""
    return aliased_columns(
        avg_review_length="avg(chars)",
        std_review_length="stddev_samp(chars)",
        avg_word_count="avg(words)",
        pct_detailed_reviews=f"100 * count_if(chars >= {DETAILED_REVIEW_CHARS}) / count(*)",
        mean_sentiment="avg(sentiment)",
        std_sentiment="stddev_samp(sentiment)",
        min_sentiment="min(sentiment)",
        max_sentiment="max(sentiment)",
        sentiment_range="max(sentiment) - min(sentiment)",
        pct_positive=f"100 * count_if(sentiment > {STRONG_SENTIMENT}D) / count(*)",
        pct_negative=f"100 * count_if(sentiment < -{STRONG_SENTIMENT}D) / count(*)",
    )


def tier_conditions(
    count_col: str, rules: VariantRules = VariantRules()
) -> dict[str, Column]:
    """Return the conditions for the 'high' and 'low' tiers, based on a variant's review count in the window."""
    tier_ranges = {
        "high": (rules.mass_market_reviews, None),
        "low": (rules.niche_reviews, rules.mass_market_reviews - 1),
    }
    return range_conditions(count_col, tier_ranges)


def with_success_tiers(
    variants: DataFrame, count_col: str, rules: VariantRules = VariantRules()
) -> DataFrame:
    """Add niche_cut, label and is_successful based on each variant's review count and avg_rating.

    Small samples inflate the mean rating, so the low tier's threshold is an upper quantile of that tier, not a constant.
    """
    variants = checkpoint(variants)
    tiers = tier_conditions(count_col, rules)
    rating = F.col("avg_rating")
    threshold = (
        describe(variants.filter(tiers["low"]), rating, {"cut": rules.niche_quantile})
        .select("cut")
        .scalar()
    )
    label = (
        F.when(tiers["high"] & (rating >= rules.mass_market_rating), "High Engagement")
        .when(tiers["low"] & (rating >= F.col("niche_cut") - TOLERANCE), "Niche")
        .otherwise("Unsuccessful")
    )
    return variants.withColumn("niche_cut", threshold).withColumns(
        {"label": label, "is_successful": flag(label != "Unsuccessful")}
    )


def window_ratings(
    reviews: DataFrame, rules: VariantRules = VariantRules()
) -> DataFrame:
    """Return each variant's product ID, with its review count and mean rating in the window."""
    aggregates = aliased_columns(review_count_90d="count(*)", avg_rating="avg(rating)")
    return (
        window_reviews(reviews, rules)
        .groupBy(VARIANT_COL)
        .agg(first_product(), *aggregates)
    )


def variant_dataset(
    reviews: DataFrame, scorer: SentimentScorer, rules: VariantRules = VariantRules()
) -> DataFrame:
    """Build one labelled row per variant, computing all features in a single aggregation."""
    features = (
        with_window_text_metrics(reviews, scorer, rules)
        .groupBy(VARIANT_COL)
        .agg(
            first_product(), *velocity_features(), *rating_features(), *text_features()
        )
    )
    labelled = with_success_tiers(features, "total_reviews_90d", rules)
    return labelled.select(
        VARIANT_COL,
        PRODUCT_COL,
        "label",
        "is_successful",
        *features.drop(VARIANT_COL, PRODUCT_COL).columns,
    )


def fill_missing_features(dataset: DataFrame) -> DataFrame:
    """Impute the features that are null for variants with a single review.

    Uses the median for std_rating and std_sentiment, the window length for the review gap, and 0 for std_review_length.
    """
    fill_values = medians(dataset, ["std_rating", "std_sentiment"])
    fill_values |= {
        "avg_days_between_reviews": float(LAST_VARIANT_DAY),
        "std_review_length": 0.0,
    }
    return dataset.withColumns(
        {name: F.coalesce(name, F.lit(value)) for name, value in fill_values.items()}
    )


def with_page_features(
    dataset: DataFrame, pages: DataFrame, store_vocab: Vocabulary
) -> DataFrame:
    """Add each variant's category and store group, and compare its window metrics with the page's lifetime metrics.

    Lifetime metrics leak future data, so they are for analysis only and must not be used for early predictions.
    """
    page_features = aliased_columns(
        has_page="true",
        store_group=store_vocab.group(),
        lifetime_avg_rating=nan_to_null("average_rating"),
    )
    page_lookup = Lookup(
        pages.select(PRODUCT_COL, "main_category", "rating_number", *page_features),
        PRODUCT_COL,
    )
    lifetime_features = aliased_columns(
        rating_early_vs_lifetime="lifetime_avg_rating - avg_rating",
        lg_lifetime_reviews="if(rating_number >= 0, log1p(rating_number), NULL)",
        review_growth_rate="rating_number / total_reviews_90d",
    )
    return page_lookup.join(dataset, "left").select(
        *dataset.columns,
        "has_page",
        "main_category",
        "store_group",
        "lifetime_avg_rating",
        *lifetime_features,
    )
