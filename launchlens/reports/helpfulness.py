"""Reports on helpful vote sparsity and whether votes reflect review age more than quality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchlens.functions.epoch import elapsed_days
from launchlens.functions.numeric import Ranges, aliased_columns, percent, range_label
from launchlens.operators import curation, ordering, statistics, summaries, timeline
from launchlens.runtime import checkpoint

AGE_BUCKETS = {
    "1-10": (1, 10),
    "11-30": (11, 30),
    "31-90": (31, 90),
    "91-180": (91, 180),
    "181-365": (181, 365),
    "366-730": (366, 730),
    "731-20000": (731, 20_000),
}
VOTE_PERCENTILES = (25, 50, 75, 95, 99)
# Vote counts above this threshold form the long tail.
TAIL_VOTES = 13
TAIL_BINS = 100


def votes_by_rating(reviews: DataFrame) -> DataFrame:
    """Return the mean helpful votes and the share of reviews with at least one vote, per rating."""
    metrics = aliased_columns(
        review_count="count(*)",
        helpful_mean="avg(helpful_vote)",
        pct_with_votes="100 * count_if(helpful_vote > 0) / count(*)",
    )
    return reviews.filter("rating IS NOT NULL").groupBy("rating").agg(*metrics)


def vote_counts(reviews: DataFrame) -> DataFrame:
    """Return the frequency of each vote count, with its percentage and cumulative percentage of reviews."""
    return summaries.value_counts(reviews, "helpful_vote").withColumnRenamed(
        "rows", "review_count"
    )


def vote_summary(reviews: DataFrame) -> DataFrame:
    """Return one row with the share of zero-vote reviews and the range, moments and exact percentiles of votes."""
    quantiles = {f"p{p}": p / 100 for p in VOTE_PERCENTILES}
    summary = ordering.describe(
        reviews, "helpful_vote", quantiles, zeros=ordering.count_where("value = 0")
    )
    return summary.select(
        *aliased_columns(
            review_count="rows",
            distinct_values="distinct_values",
            pct_zero=percent("zeros", "rows"),
        ),
        *aliased_columns(
            **{
                f"votes_{name}": name
                for name in ("min", "max", "mean", "std", *quantiles)
            }
        ),
    )


def vote_histograms(reviews: DataFrame) -> DataFrame:
    """Build separate vote histograms for the 'bulk' and the 'tail', since one scale can't show both."""
    votes = F.col("helpful_vote")
    segments = {
        "bulk": (votes < TAIL_VOTES, TAIL_VOTES),
        "tail": (votes > TAIL_VOTES, TAIL_BINS),
    }
    return summaries.histograms(reviews, "helpful_vote", segments).withColumnRenamed(
        "rows", "review_count"
    )


def _votes_and_ages(reviews: DataFrame) -> DataFrame:
    """Return helpful votes and age in days, as of the end of the dataset, for each review of a kept product."""
    kept_reviews = curation.kept_reviews(reviews, curation.product_index(reviews))
    age_days = elapsed_days(
        F.unix_millis("review_date"), F.unix_millis(timeline.dataset_end(reviews))
    )
    return kept_reviews.select(age_days.alias("age"), "helpful_vote")


def age_correlation(reviews: DataFrame) -> DataFrame:
    """Return one row with the Pearson and Spearman correlations of review age and votes for kept products."""
    pair_counts = (
        _votes_and_ages(reviews)
        .groupBy("age", "helpful_vote")
        .agg(F.count("*").alias("reviews"))
    )
    ranked = checkpoint(
        statistics.with_average_ranks(pair_counts, ["age", "helpful_vote"], "reviews")
    )
    return ranked.agg(
        *aliased_columns(
            review_count="coalesce(sum(reviews), 0)",
            pearson=statistics.weighted_pearson(
                ranked, "age", "helpful_vote", "reviews"
            ),
            spearman=statistics.weighted_pearson(
                ranked, "age_rank", "helpful_vote_rank", "reviews"
            ),
        )
    )


def votes_by_age(reviews: DataFrame, buckets: Ranges = AGE_BUCKETS) -> DataFrame:
    """Summarise helpful votes per review age bucket (in days) for kept products."""
    summary = ordering.describe(
        _votes_and_ages(reviews).withColumn("age_bucket", range_label("age", buckets)),
        "helpful_vote",
        {"helpful_median": 0.5, "helpful_p95": 0.95},
        ["age_bucket"],
        voted=ordering.count_where("value > 0"),
    )
    return summaries.with_all_labels(summary, "age_bucket", buckets, ["rows"]).select(
        "age_bucket",
        *aliased_columns(review_count="rows", helpful_mean="mean"),
        "helpful_median",
        "helpful_p95",
        percent("voted", "rows").alias("pct_helpful_pos"),
    )
