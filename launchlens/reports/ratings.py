"""Rating distributions and consistency checks between ratings and the star counts mentioned in titles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchlens.config import PRODUCT_COL, STARS
from launchlens.functions import text
from launchlens.functions.numeric import aliased_columns, percent
from launchlens.operators import ordering, summaries


def distribution(reviews: DataFrame) -> DataFrame:
    """Return each rating's count, share and cumulative share, flagging valid star values."""
    counts = summaries.value_counts(reviews, "rating").withColumnRenamed(
        "rows", "review_count"
    )
    return counts.withColumn("is_valid_star", F.col("rating").isin(*STARS))


def ratings_by_verified_purchase(reviews: DataFrame) -> DataFrame:
    """Return the share of reviews and rating statistics for verified and unverified purchases."""
    summary = ordering.describe(
        reviews, "rating", {"median": 0.5}, ["verified_purchase"]
    )
    metrics = aliased_columns(
        review_count="rows",
        pct_of_reviews=percent("rows", summary.agg(F.sum("rows")).scalar()),
        rated_count="filled",
        **{f"rating_{name}": name for name in ("mean", "median", "std", "min", "max")},
    )
    return summary.select("verified_purchase", *metrics)


def title_mismatches(reviews: DataFrame) -> DataFrame:
    """For each star value, count the reviews titled with exactly its phrase and those whose rating differs."""
    phrases = F.lit([text.STAR_PHRASES[star] for star in STARS])
    # Lowercasing is expensive, so first filter to titles with the same length as a phrase.
    candidates = reviews.filter(
        F.octet_length("title").isin(sorted(set(map(len, text.STAR_PHRASES.values()))))
    )
    with_stars = candidates.withColumn(
        "stars", F.array_position(phrases, F.lower("title")).cast("int")
    )
    count_exprs = {
        "titled_count": "count(*)",
        "mismatch_count": "count_if(NOT rating <=> stars)",
    }
    counts = summaries.with_all_labels(
        with_stars.groupBy("stars").agg(*aliased_columns(**count_exprs)),
        "stars",
        STARS,
        list(count_exprs),
    )
    return counts.select(
        "stars", phrases[F.col("stars") - 1].alias("phrase"), *count_exprs
    )


def _filter_by_title_stars(reviews: DataFrame, stars: int) -> DataFrame:
    matched = reviews.filter(text.mentions_stars("title", stars))
    return matched.withColumn("is_strict", text.is_star_phrase_only("title", stars))


def title_contradictions(reviews: DataFrame, stars: int) -> DataFrame:
    """Return reviews whose title mentions ``stars`` but whose rating differs.

    ``is_strict`` flags titles that contain only the star phrase.
    """
    mismatched = _filter_by_title_stars(reviews, stars).filter(
        ~F.col("rating").eqNullSafe(stars)
    )
    return mismatched.select(
        PRODUCT_COL, "user_id", "timestamp", "rating", "title", "text", "is_strict"
    )


def ratings_for_star_titles(reviews: DataFrame, stars: int) -> DataFrame:
    """Count the reviews whose title mentions ``stars``, grouped by ``is_strict`` and rating."""
    grouped = _filter_by_title_stars(reviews, stars).groupBy("is_strict", "rating")
    return grouped.agg(
        *aliased_columns(
            review_count="count(*)", distinct_titles="count(DISTINCT title)"
        )
    )
