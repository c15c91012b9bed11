"""Reports on review activity over time and by user."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchlens.config import PRODUCT_COL, VARIANT_COL
from launchlens.functions.epoch import utc_date, utc_year
from launchlens.functions.numeric import (
    Ranges,
    aliased_columns,
    percent,
    range_conditions,
)
from launchlens.functions.text import review_length
from launchlens.operators import ordering, summaries, timeline

TOP_USERS = 25
ACTIVITY_BUCKETS = {
    "1": (1, 1),
    "2": (2, 2),
    "3-5": (3, 5),
    "6-10": (6, 10),
    "11-20": (11, 20),
    "21-50": (21, 50),
    "51-100": (51, 100),
    "101+": (101, None),
}
USER_RATING_PERCENTILES = (5, 25, 50, 75, 85, 95, 99)
REVIEW_PERCENTILES = (25, 50, 75, 90, 95, 99)
# Distinct-count sketches keep the 2**15 smallest hashes, for a standard error of 0.6%.
SKETCH_BITS = 15


def summarise_by_year(reviews: DataFrame) -> DataFrame:
    """Return the review count, date range and number of product and variant launches per year."""
    with_year = reviews.withColumn("year", utc_year("timestamp"))
    # Grouping sets compute all three groupings in one scan. Each group is assigned to the year of its first review.
    grouped = with_year.groupingSets(
        [["year"], [PRODUCT_COL], [VARIANT_COL]], "year", PRODUCT_COL, VARIANT_COL
    ).agg(
        *aliased_columns(rows="count(*)", first="min(timestamp)", last="max(timestamp)")
    )
    return grouped.groupBy(utc_year("first").alias("review_year")).agg(
        *aliased_columns(
            review_count="sum(rows) FILTER (WHERE year IS NOT NULL)",
            first_date=utc_date(F.min("first")),
            last_date=utc_date(F.expr("max(last) FILTER (WHERE year IS NOT NULL)")),
            products_launched=F.count(PRODUCT_COL),
            variants_launched=F.count(VARIANT_COL),
        )
    )


def estimate_distinct_counts(reviews: DataFrame) -> DataFrame:
    """Estimate distinct users, products and variants per year and overall ('all'). Only sketches are shuffled.

    Uses theta sketches because their estimate depends only on the set of ids, while HLL varies with input order.
    """
    id_columns = {
        "reviewers": "user_id",
        "products": PRODUCT_COL,
        "variants": VARIANT_COL,
    }
    sketches = {
        name: F.theta_sketch_agg(column, SKETCH_BITS)
        for name, column in id_columns.items()
    }
    by_year = reviews.groupBy(utc_year("timestamp").cast("string").alias("period"))
    yearly = by_year.agg(*aliased_columns(review_count="count(*)", **sketches))
    sketch_unions = [F.theta_union_agg(name, SKETCH_BITS) for name in id_columns]
    overall = yearly.agg(
        F.lit("all"), F.expr("coalesce(sum(review_count), 0)"), *sketch_unions
    )
    return yearly.union(overall).withColumns(
        {name: F.theta_sketch_estimate(name) for name in id_columns}
    )


def review_quantiles(reviews: DataFrame) -> DataFrame:
    """Compute nearest-rank percentiles of helpful votes, review length and days since launch.

    All three are integers, so a frequency table is exact and cheaper than a sketch.
    """
    product_days = timeline.with_day_from_launch(timeline.product_days(reviews))
    review_metrics = reviews.select(
        "helpful_vote", *aliased_columns(review_length=review_length(), reviews="1L")
    )
    unpivoted = ordering.unpivot_columns(
        product_days, ["day_from_launch"], "measure", ["reviews"]
    ).unionByName(
        ordering.unpivot_columns(
            review_metrics, ["helpful_vote", "review_length"], "measure", ["reviews"]
        )
    )
    percentile = F.explode(F.lit(list(REVIEW_PERCENTILES)))
    estimates = (
        ordering.distribution(unpivoted, "value", ["measure"], weight="reviews")
        .withColumn("percentile", percentile)
        .filter("100 * (filled_before + filled) >= percentile * filled_total")
        .groupBy("measure", "percentile")
        .agg(
            *aliased_columns(
                review_count="max(filled_total)", estimate="bigint(min(value))"
            )
        )
    )
    measures = summaries.label_rows(
        reviews.sparkSession,
        measure=["helpful_vote", "review_length", "day_from_launch"],
    )
    report = measures.withColumn("percentile", percentile).join(
        estimates, ["measure", "percentile"], "left"
    )
    return report.fillna(0, ["review_count"])


def _reviews_per_user(reviews: DataFrame) -> DataFrame:
    return reviews.groupBy("user_id").agg(F.count("*").alias("review_count"))


def user_activity_distribution(
    reviews: DataFrame, buckets: Ranges = ACTIVITY_BUCKETS
) -> DataFrame:
    """Count users per review count bucket, with the overall 95th percentile of reviews per user."""
    # This table stays small: n distinct counts require at least n * n / 2 reviews.
    frequencies = (
        _reviews_per_user(reviews)
        .groupBy("review_count")
        .agg(F.count("*").alias("users"))
    )

    def build_metrics(in_bucket: Column) -> list[Column]:
        user_count = F.coalesce(F.sum(F.when(in_bucket, F.col("users"))), F.lit(0))
        return aliased_columns(
            reviewers=user_count,
            pct_of_reviewers=percent(user_count, F.sum("users")),
            p95_reviews="percentile(review_count, 0.95D, users)",
        )

    return summaries.segment_report(
        frequencies, "bucket", range_conditions("review_count", buckets), build_metrics
    )


def _rating_percentiles() -> list[Column]:
    # The aggregation buffer holds one count per distinct rating.
    percentiles = F.percentile("rating", [p / 100 for p in USER_RATING_PERCENTILES])
    return [
        percentiles[i].alias(f"rating_p{p:02}")
        for i, p in enumerate(USER_RATING_PERCENTILES)
    ]


def top_users(reviews: DataFrame, top_n: int = TOP_USERS) -> DataFrame:
    """Rank the most active users, with their distinct variant and product counts and rating percentiles."""
    top_reviewers = ordering.largest(
        _reviews_per_user(reviews), "review_count", "user_id", top_n, "reviewer_rank"
    )
    distinct_counts = aliased_columns(
        variants=F.count_distinct(VARIANT_COL), products=F.count_distinct(PRODUCT_COL)
    )
    # Safe to broadcast: top_reviewers has at most `top_n` rows.
    user_reviews = reviews.join(F.broadcast(top_reviewers), "user_id")
    return user_reviews.groupBy("user_id", "reviewer_rank", "review_count").agg(
        *distinct_counts, *_rating_percentiles()
    )


def user_profile(reviews: DataFrame, user_id: str | None) -> DataFrame:
    """Return one row with a user's share of all reviews, repeat-review counts and rating percentiles.

    The result is empty for an unknown user. The filter is pushed down to the scan; other users' rows are only counted.
    """
    user_reviews = reviews.filter(F.col("user_id") == F.lit(user_id))

    def count_distinct_and_repeated(key: str) -> Column:
        return (
            user_reviews.groupBy(key)
            .count()
            .agg(F.expr("array(count(*), count_if(count > 1))"))
            .scalar()
        )

    variant_counts = count_distinct_and_repeated(VARIANT_COL)
    product_counts = count_distinct_and_repeated(PRODUCT_COL)
    metrics = aliased_columns(
        pct_of_reviews=percent("review_count", reviews.agg(F.count("*")).scalar()),
        variants=variant_counts[0],
        products=product_counts[0],
        repeated_variants=variant_counts[1],
        repeated_products=product_counts[1],
    )
    user_stats = user_reviews.groupBy("user_id").agg(
        F.count("*").alias("review_count"), *_rating_percentiles()
    )
    return user_stats.select(
        "user_id",
        "review_count",
        *metrics,
        *user_stats.drop("user_id", "review_count").columns,
    )


def get_most_reviewed_key(reviews: DataFrame, key: str) -> str | None:
    """Return the product or user id with the most reviews (smallest id on ties), or None if there are no reviews."""
    top_row = reviews.groupBy(key).count().orderBy(F.desc("count"), key).first()
    return top_row[key] if top_row else None
