"""Features from a product's first 28 days, and success labels from the next 28.

All features except the sentiment percentiles are derived from additive totals. These are partially aggregated
before the shuffle, so a best-seller shuffles at most one row per input partition. They are also bit-identical
regardless of row order, which keeps models reproducible.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchlens.config import (
    EARLY_DAYS,
    LAST_OUTCOME_DAY,
    PRODUCT_COL,
    STARS,
    TOLERANCE,
    LaunchRules,
)
from launchlens.functions.numeric import aliased_columns, slope_from_sums, std_from_sums
from launchlens.functions.text import POLARITY_THRESHOLD, sentiment_input_text
from launchlens.operators import curation, timeline
from launchlens.operators.sentiment import SentimentScorer, truncate_to_scored_text
from launchlens.operators.timeline import IS_EARLY, IS_OUTCOME
from launchlens.sources.parquet import nullify_nan_ratings

CURATION_FLAGS = ("keep_product", "eligible", "observable_55d")
ACTIVITY = (
    "reviews_28d",
    "active_days_28d",
    "reviews_7d",
    "reviews_14d",
    "helpful_sum_28d",
    "reviews_per_day_28d",
    "share_reviews_7d",
    "share_reviews_14d",
    "avg_rating_28d",
    "std_rating_28d",
    "low_star_share_28d",
    "helpful_mean_28d",
    "helpful_share_pos_28d",
    "verified_rate_28d",
)
STAR_MIX = (
    *(f"share_{star}star_28d" for star in STARS),
    "neg_share_28d",
    "neu_share_28d",
    "pos_share_28d",
    "net_rating_balance_28d",
    "rating_polarity_28d",
    "extreme_polarity_28d",
    "div_rating_28d",
)
SENTIMENT = (
    "sentiment_mean_28d",
    "sentiment_std_28d",
    "sentiment_p05_28d",
    "sentiment_p95_28d",
    "pct_pos_28d",
    "pct_neg_28d",
    "pct_neu_28d",
)
TRENDS = (
    "rating_slope_28d",
    "sentiment_slope_28d",
    "rating_trend_enough_reviews",
    "sentiment_trend_enough_reviews",
)
OUTCOMES = (
    "future_reviews_28d",
    "future_avg_rating",
    "future_low_star_rating",
    "rating_delta",
    "rating_stability",
    "traction_label",
    "success_label",
)
FEATURES = (*ACTIVITY, *STAR_MIX, *SENTIMENT, *TRENDS)
# Features that can be null when a product has no ratings, no vote counts, or only a single value.
NULLABLE_FEATURES = (
    "avg_rating_28d",
    "std_rating_28d",
    "helpful_mean_28d",
    "sentiment_std_28d",
    *STAR_MIX,
)
MODEL_COLUMNS = (PRODUCT_COL, *CURATION_FLAGS, *FEATURES, *OUTCOMES)

MIN_TREND_REVIEWS = 3
# Sentiment has four decimal places, so scaling it to whole numbers (``ticks``) makes its sums exact.
SENTIMENT_SCALE = 10_000


def _filtered_aggregates(window: str, **aggregates: str) -> list[Column]:
    return aliased_columns(
        **{
            name: f"{aggregate} FILTER (WHERE {window})"
            for name, aggregate in aggregates.items()
        }
    )


def _rating_totals() -> list[Column]:
    common_aggs = {
        "rated": "count(rating)",
        "rating_sum": "sum(rating)",
        "low_stars": "count_if(rating <= 2)",
    }
    early_aggs = _filtered_aggregates(
        IS_EARLY,
        **common_aggs,
        **{f"stars_{star}": f"count_if(rating = {star})" for star in STARS},
        reviews_28d="count(*)",
        reviews_7d="count_if(day_from_launch < 7)",
        reviews_14d="count_if(day_from_launch < 14)",
        votes="sum(helpful_vote)",
        vote_counts="count(helpful_vote)",
        voted="count_if(helpful_vote > 0)",
        verified="count_if(verified_purchase)",
        rating_squares="sum(rating * rating)",
        # A bitmask with one bit per day counts distinct days without a second shuffle.
        day_bits="bit_or(shiftleft(1, day_from_launch))",
        rated_day_bits="bit_or(shiftleft(1, rated_day))",
        rated_days="sum(rated_day)",
        rated_day_squares="sum(rated_day * rated_day)",
        rating_by_day="sum(rating * rated_day)",
    )
    future_aggs = {
        f"future_{name}": aggregate for name, aggregate in common_aggs.items()
    }
    return early_aggs + _filtered_aggregates(
        IS_OUTCOME, future_reviews_28d="count(*)", **future_aggs
    )


def _sentiment_totals() -> list[Column]:
    return _filtered_aggregates(
        IS_EARLY,
        tick_sum="sum(ticks)",
        tick_squares="sum(ticks * ticks)",
        ticks_by_day="sum(ticks * day_from_launch)",
        days="sum(day_from_launch)",
        day_squares="sum(day_from_launch * day_from_launch)",
        positive=f"count_if(sentiment >= {POLARITY_THRESHOLD}D)",
        negative=f"count_if(sentiment <= -{POLARITY_THRESHOLD}D)",
        # The aggregation buffer holds one count per distinct score, so at most 20,001 entries.
        sentiment_tails="percentile(sentiment, array(0.05D, 0.95D))",
    )


def _trend(name: str, day_bits: str, slope: Column) -> list[Column]:
    has_enough_reviews = f"reviews_28d >= {MIN_TREND_REVIEWS}"
    return [
        F.when(F.expr(f"{has_enough_reviews} AND bit_count({day_bits}) > 1"), slope)
        .otherwise(0.0)
        .alias(f"{name}_slope_28d"),
        F.expr(f"int({has_enough_reviews}) AS {name}_trend_enough_reviews"),
    ]


def _rating_features() -> list[Column]:
    negative = "(stars_1 + stars_2)"
    positive = "(stars_4 + stars_5)"
    slope = slope_from_sums(
        "rated", "rated_days", "rating_sum", "rated_day_squares", "rating_by_day"
    )
    return _trend("rating", "rated_day_bits", slope) + aliased_columns(
        active_days_28d="bigint(bit_count(day_bits))",
        reviews_per_day_28d=f"reviews_28d / {EARLY_DAYS}",
        share_reviews_7d="reviews_7d / reviews_28d",
        share_reviews_14d="reviews_14d / reviews_28d",
        avg_rating_28d="try_divide(rating_sum, rated)",
        std_rating_28d=std_from_sums("rated", "rating_sum", "rating_squares"),
        low_star_share_28d="low_stars / reviews_28d",
        helpful_sum_28d="coalesce(votes, 0)",
        helpful_mean_28d="try_divide(votes, vote_counts)",
        helpful_share_pos_28d="voted / reviews_28d",
        verified_rate_28d="verified / reviews_28d",
        **{
            f"share_{star}star_28d": f"try_divide(stars_{star}, rated)"
            for star in STARS
        },
        neg_share_28d=f"try_divide({negative}, rated)",
        neu_share_28d="try_divide(stars_3, rated)",
        pos_share_28d=f"try_divide({positive}, rated)",
        net_rating_balance_28d=f"try_divide({positive} - {negative}, rated)",
        rating_polarity_28d=f"try_divide({positive} + {negative}, rated)",
        extreme_polarity_28d="try_divide(stars_1 + stars_5, rated)",
        div_rating_28d=f"try_divide(2 * least({positive}, {negative}), rated)",
    )


def _sentiment_features() -> list[Column]:
    slope = (
        slope_from_sums(
            "reviews_28d", "days", "tick_sum", "day_squares", "ticks_by_day"
        )
        / SENTIMENT_SCALE
    )
    return _trend("sentiment", "day_bits", slope) + aliased_columns(
        sentiment_mean_28d=f"tick_sum / (reviews_28d * {SENTIMENT_SCALE})",
        sentiment_std_28d=std_from_sums("reviews_28d", "tick_sum", "tick_squares")
        / SENTIMENT_SCALE,
        sentiment_p05_28d="sentiment_tails[0]",
        sentiment_p95_28d="sentiment_tails[1]",
        pct_pos_28d="positive / reviews_28d",
        pct_neg_28d="negative / reviews_28d",
        pct_neu_28d="(reviews_28d - positive - negative) / reviews_28d",
    )


def _outcomes(rules: LaunchRules) -> list[Column]:
    future_rating = "try_divide(future_rating_sum, future_rated)"
    delta = f"{future_rating} - try_divide(rating_sum, rated)"
    is_stable = f"abs({delta}) <= {rules.max_rating_drift + TOLERANCE}D"
    return aliased_columns(
        future_avg_rating=future_rating,
        future_low_star_rating="try_divide(future_low_stars, future_reviews_28d)",
        rating_delta=delta,
        rating_stability=f"if({is_stable}, 1, 0)",
        traction_label="int(future_reviews_28d > 0)",
        success_label=f"if({is_stable} AND {future_rating} > {rules.success_rating}D, 1, 0)",
    )


def _aggregate_by_product(reviews: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the rating totals and ``extra_aggs`` per product from reviews that have day_from_launch."""
    window_reviews = nullify_nan_ratings(reviews).filter(timeline.IN_EITHER_WINDOW)
    by_product = window_reviews.withColumn(
        "rated_day", F.expr("nvl2(rating, day_from_launch, NULL)")
    ).groupBy(PRODUCT_COL)
    return by_product.agg(
        F.min("launch_date").alias("launch_date"), *_rating_totals(), *extra_aggs
    )


def rating_features(
    reviews: DataFrame, rules: LaunchRules = LaunchRules()
) -> DataFrame:
    """Compute labels and non-text features from raw reviews for the products that pass curation."""
    window_reviews = timeline.reviews_through_day(
        reviews, curation.candidate_launches(reviews, rules), LAST_OUTCOME_DAY
    )
    features = (
        _aggregate_by_product(window_reviews)
        .filter(curation.is_eligible(rules))
        .select("*", *_rating_features(), *_outcomes(rules))
    )
    return features.select(PRODUCT_COL, "launch_date", *ACTIVITY, *STAR_MIX, *OUTCOMES)


def all_features(
    scored_reviews: DataFrame, rules: LaunchRules = LaunchRules()
) -> DataFrame:
    """Compute launch_date, all features and the outcomes per product in a single aggregation.

    ``scored_reviews`` must have launch_date, day_from_launch and, for reviews in the early window, sentiment.
    """
    totals = _aggregate_by_product(
        scored_reviews.withColumn(
            "ticks", F.rint(F.col("sentiment") * SENTIMENT_SCALE)
        ),
        *_sentiment_totals(),
    )
    features = totals.select(
        "*", *_rating_features(), *_sentiment_features(), *_outcomes(rules)
    )
    return features.select(PRODUCT_COL, "launch_date", *FEATURES, *OUTCOMES)


def with_early_sentiment(reviews: DataFrame, scorer: SentimentScorer) -> DataFrame:
    """Add sentiment scores for reviews in the early window. The text of later reviews is not scored."""
    return scorer.score(
        reviews, sentiment=F.when(F.expr(IS_EARLY), sentiment_input_text())
    )


def features_since_launch(
    reviews: DataFrame,
    launches: DataFrame,
    scorer: SentimentScorer,
    rules: LaunchRules = LaunchRules(),
) -> DataFrame:
    """Compute ``all_features`` from raw reviews for the products in ``launches``."""
    window_reviews = timeline.reviews_through_day(
        truncate_to_scored_text(reviews), launches, LAST_OUTCOME_DAY
    )
    return all_features(with_early_sentiment(window_reviews, scorer), rules)


def labelled_products(
    reviews: DataFrame, scorer: SentimentScorer, rules: LaunchRules = LaunchRules()
) -> DataFrame:
    """Compute ``all_features`` from raw reviews for products that pass curation, without writing curated tables."""
    candidates = curation.candidate_launches(reviews, rules)
    return features_since_launch(reviews, candidates, scorer, rules).filter(
        curation.is_eligible(rules)
    )


def model_table(
    curated_reviews: DataFrame,
    product_index: DataFrame,
    scorer: SentimentScorer,
    rules: LaunchRules = LaunchRules(),
) -> DataFrame:
    """Build the 48-column modelling table: product key, three curation flags, 37 features and seven outcomes."""
    curation_flags = product_index.filter("keep_product").select(
        PRODUCT_COL, *CURATION_FLAGS
    )
    return curation_flags.join(
        all_features(with_early_sentiment(curated_reviews, scorer), rules), PRODUCT_COL
    ).select(*MODEL_COLUMNS)
