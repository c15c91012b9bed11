"""Analyses used to choose the window and tiers of the 90-day variant study.

``ratings`` is the output of ``variants.window_ratings``; ``stats`` is the output of ``variants.lifetime_stats``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchlens.config import LAST_VARIANT_DAY, VARIANT_COL, VariantRules
from launchlens.functions.numeric import (
    Ranges,
    aliased_columns,
    percent,
    range_label,
    range_conditions,
)
from launchlens.functions.text import review_length
from launchlens.operators import ordering, statistics, summaries, variants
from launchlens.operators.joins import Lookup

ENGAGEMENT_TIERS = {"high": (7, None), "low": (2, 6), "least": (1, 1)}
TIER_PERCENTILES = (38, 75, 80, 85, 90)
COUNT_BRACKETS = {
    "3-5": (3, 5),
    "6-9": (6, 9),
    "10-14": (10, 14),
    "15-19": (15, 19),
    "20-29": (20, 29),
    "30+": (30, None),
}
LIFECYCLE_PERIODS = {
    "Week 1": (0, 7),
    "Days 8-30": (8, 30),
    "Days 31-60": (31, 60),
    "Days 61-90": (61, 90),
    "Days 91-180": (91, 180),
    "Days 181-365": (181, 365),
    "Year 2+": (366, None),
}
CORRELATED_STATS = (
    "rating_mean",
    "rating_std",
    "review_count",
    "helpful_avg",
    "helpful_total",
    "verified_mean",
)


def count_distribution(ratings: DataFrame) -> DataFrame:
    """Return the count, share and cumulative share of variants for each 90-day review count."""
    return summaries.value_counts(ratings, "review_count_90d").withColumnRenamed(
        "rows", "variants"
    )


def tier_breakdown(
    ratings: DataFrame, rules: VariantRules = VariantRules()
) -> DataFrame:
    """Return variant counts, success counts and their percentages for the 'high', 'low' and 'all' tiers."""

    def build_metrics(in_tier: Column) -> list[Column]:
        variant_count = F.count_if(in_tier)
        success_count = F.count_if(in_tier & (F.col("is_successful") == 1))
        return aliased_columns(
            variants=variant_count,
            successes=success_count,
            pct_of_variants=percent(variant_count, F.count("*")),
            success_pct_of_tier=percent(success_count, variant_count),
            success_pct_of_all=percent(success_count, F.count("*")),
        )

    tiers = variants.tier_conditions("review_count_90d", rules) | {"all": F.lit(True)}
    labelled = variants.with_success_tiers(ratings, "review_count_90d", rules)
    return summaries.segment_report(labelled, "tier", tiers, build_metrics)


def tier_percentiles(ratings: DataFrame, tiers: Ranges = ENGAGEMENT_TIERS) -> DataFrame:
    """Return exact percentiles of the variants' mean ratings for each review count tier."""
    quantiles = {
        f"rating_p{percentile}": percentile / 100 for percentile in TIER_PERCENTILES
    }
    tiered = ratings.withColumn("tier", range_label("review_count_90d", tiers))
    summary = ordering.describe(
        tiered, "avg_rating", quantiles, ["tier"]
    ).withColumnRenamed("rows", "variants")
    return summaries.with_all_labels(
        summary.select("tier", "variants", *quantiles), "tier", tiers, ["variants"]
    )


def ratings_by_count_bracket(
    ratings: DataFrame, brackets: Ranges = COUNT_BRACKETS
) -> DataFrame:
    """Summarize the variants' mean ratings by review count bracket, including the percentage averaging 5 stars."""
    summary = ordering.describe(
        ratings.withColumn("bracket", range_label("review_count_90d", brackets)),
        "avg_rating",
        {"median_rating": 0.5, "p75_rating": 0.75},
        ["bracket"],
        perfect=ordering.count_where("value = 5"),
    )
    # Variants below the first bracket fall into a null group, so this sum covers all variants.
    total_variants = summary.agg(F.sum("rows")).scalar()
    return summaries.with_all_labels(summary, "bracket", brackets, ["rows"]).select(
        "bracket",
        *aliased_columns(
            variants="rows",
            pct_of_variants=percent("rows", total_variants),
            mean_rating="mean",
        ),
        "median_rating",
        "p75_rating",
        percent("perfect", "rows").alias("pct_perfect"),
    )


def reviews_by_period(
    reviews: DataFrame, periods: Ranges = LIFECYCLE_PERIODS
) -> DataFrame:
    """Return the count and percentage of reviews in each period, measured in days since variant launch."""

    def build_metrics(in_period: Column) -> list[Column]:
        return aliased_columns(
            review_count=F.count_if(in_period),
            pct=percent(F.count_if(in_period), F.count("*")),
        )

    with_day = (
        Lookup(variants.variant_launches(reviews), VARIANT_COL)
        .join(reviews)
        .withColumn("day", variants.variant_day())
    )
    counts = summaries.segment_report(
        with_day, "period", range_conditions("day", periods), build_metrics
    )
    first_day = F.coalesce(
        *(
            F.when(F.col("period") == name, start)
            for name, (start, _) in periods.items()
        )
    )
    return counts.select("period", first_day.alias("first_day"), "review_count", "pct")


def population_summary(
    reviews: DataFrame, rules: VariantRules = VariantRules()
) -> DataFrame:
    """Summarize the study's reviews in one row: share of all reviews, launch and day ranges, and p75 length."""
    launches = Lookup(variants.variant_launches(reviews), VARIANT_COL)
    is_established = variants.is_established(rules)
    in_window = is_established & (F.col("day") <= LAST_VARIANT_DAY)
    launch_ts = F.when(in_window, F.timestamp_millis("launch_millis"))
    metrics = aliased_columns(
        total_reviews="count(*)",
        total_variants=launches.table.agg(F.count("*")).scalar(),
        negative_days="count_if(day < 0)",
        window_reviews=F.count_if(in_window),
        window_variants=launches.table.agg(F.count_if(is_established)).scalar(),
        pct_window=percent(F.count_if(in_window), F.count("*")),
        first_launch=F.min(launch_ts),
        last_launch=F.max(launch_ts),
        max_day=F.max(F.when(in_window, F.col("day"))),
        # The exact percentile buffers one count per distinct length. The buffer stays small because
        # n distinct lengths require about n * n / 2 characters of text.
        length_p75=F.percentile(F.when(in_window, F.col("chars")), 0.75),
    )
    with_launch = launches.join(reviews.withColumn("chars", review_length()))
    return with_launch.withColumn("day", variants.variant_day()).agg(*metrics)


def engagement_split(stats: DataFrame) -> DataFrame:
    """Return mean statistics for variants with a 'high' (> 1) and a 'low' (< 1) ``helpful_ratio``."""

    def build_metrics(in_segment: Column) -> list[Column]:
        return aliased_columns(
            variants=F.count_if(in_segment),
            avg_rating=F.avg(F.when(in_segment, F.col("rating_mean"))),
            avg_rating_std=F.avg(F.when(in_segment, F.col("rating_std"))),
            avg_review_count=F.avg(F.when(in_segment, F.col("review_count"))),
        )

    ratio = F.col("helpful_ratio")
    return summaries.segment_report(
        stats, "engagement", {"high": ratio > 1, "low": ratio < 1}, build_metrics
    )


def stat_correlations(stats: DataFrame) -> DataFrame:
    """Return the Pearson correlation for each ordered pair of six lifetime statistics."""
    return statistics.correlation_matrix(stats, CORRELATED_STATS).toDF(
        "measure_a", "measure_b", "variants", "pearson"
    )
