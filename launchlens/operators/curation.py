"""Select the products that can be modelled, and filter reviews and product pages to them.

A product is kept if it is eligible (it has enough early reviews to compute features) and observable (the dataset
covers its whole outcome window, so an absence of reviews there means failure rather than missing data).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchlens.config import EARLY_DAYS, LAST_OUTCOME_DAY, PRODUCT_COL, LaunchRules
from launchlens.functions.epoch import (
    MILLIS_PER_DAY,
    calendar_days,
    epoch_day,
    utc_year,
)
from launchlens.functions.numeric import aliased_columns
from launchlens.operators import timeline
from launchlens.sources.parquet import select_available, nullify_nan_ratings

INDEX_COLUMNS = (
    "parent_asin",
    "launch_date",
    "launch_year",
    "reviews_28d",
    "future_reviews_28d",
    "dataset_end",
    "observable_55d",
    "eligible",
    "keep_product",
    "traction_flag",
    "low_traction_flag",
)
REVIEW_COLUMNS = (
    "parent_asin",
    "asin",
    "rating",
    "text",
    "title",
    "helpful_vote",
    "verified_purchase",
    "timestamp",
    "review_date",
    "launch_date",
    "day_from_launch",
    "user_id",
)
# Media links and rarely populated fields.
UNUSED_PAGE_COLUMNS = ("images", "videos", "bought_together", "categories")

# The quality report's approximate percentiles have a relative rank error of at most 1 / accuracy.
_PERCENTILE_ACCURACY = 20_000


def is_eligible(rules: LaunchRules = LaunchRules()) -> Column:
    """Return whether a product's reviews_28d meets the minimum early review count."""
    return F.col("reviews_28d") >= rules.min_early_reviews


def is_observable(
    dataset_end: Column | str, rules: LaunchRules = LaunchRules()
) -> Column:
    """Return whether the dataset covers the whole outcome window after a product's launch_date."""
    launch_millis = F.unix_millis("launch_date")
    cutoff_day = epoch_day(F.unix_millis(dataset_end)) - LAST_OUTCOME_DAY
    if rules.observe_whole_cutoff_day:
        return epoch_day(launch_millis) <= cutoff_day
    return launch_millis <= cutoff_day.cast("long") * MILLIS_PER_DAY


def with_curation_flags(
    launches: DataFrame, dataset_end: Column, rules: LaunchRules = LaunchRules()
) -> DataFrame:
    """Add the index's curation flags. Requires launch_date, reviews_28d and future_reviews_28d."""
    eligible = is_eligible(rules)
    observable = is_observable("dataset_end", rules)
    traction = F.when(observable, F.expr("int(future_reviews_28d > 0)"))
    return launches.withColumn("dataset_end", dataset_end).withColumns(
        {
            "launch_year": utc_year(F.unix_millis("launch_date")),
            "observable_55d": observable,
            "eligible": eligible,
            "keep_product": eligible & observable,
            "traction_flag": traction,
            "low_traction_flag": 1 - traction,
        }
    )


def product_index(reviews: DataFrame, rules: LaunchRules = LaunchRules()) -> DataFrame:
    """Return one row per reviewed product, with its launch date, review counts per window and curation flags."""
    launches = timeline.product_launches(reviews)
    return with_curation_flags(launches, timeline.dataset_end(reviews), rules).select(
        *INDEX_COLUMNS
    )


def candidate_launches(
    reviews: DataFrame, rules: LaunchRules = LaunchRules()
) -> DataFrame:
    """Return the launch dates of observable products whose total review count meets the eligibility threshold.

    Callers that already count early reviews can use this as a prefilter and apply ``is_eligible`` afterwards,
    which avoids the shuffles needed to build the full index.
    """
    has_min_reviews = F.col("total_reviews") >= rules.min_early_reviews
    observable = is_observable(timeline.dataset_end(reviews), rules)
    return (
        timeline.launch_dates(reviews)
        .filter(has_min_reviews & observable)
        .select(PRODUCT_COL, "launch_date")
    )


def kept_launches(index: DataFrame) -> DataFrame:
    """Return the id and launch_date of products flagged keep_product."""
    return index.filter("keep_product").select(PRODUCT_COL, "launch_date")


def kept_reviews(reviews: DataFrame, index: DataFrame) -> DataFrame:
    """Return all reviews of kept products, with day_from_launch. Columns missing from the input are omitted."""
    joined = timeline.join_launches(nullify_nan_ratings(reviews), kept_launches(index))
    return select_available(joined, REVIEW_COLUMNS)


def kept_reviews_through_day(
    reviews: DataFrame, index: DataFrame, last_day: int
) -> DataFrame:
    """Return the curated reviews from launch through ``last_day``."""
    return timeline.reviews_through_day(
        nullify_nan_ratings(reviews), kept_launches(index), last_day
    )


def early_reviews(reviews: DataFrame, rules: LaunchRules = LaunchRules()) -> DataFrame:
    """Filter raw reviews to days 0 to 27 after launch for kept products."""
    return kept_reviews_through_day(
        reviews, product_index(reviews, rules), EARLY_DAYS - 1
    )


def kept_pages(pages: DataFrame, index: DataFrame) -> DataFrame:
    """Filter pages to kept products and drop unused columns. The join key is unique on both sides, so has no skew."""
    return pages.drop(*UNUSED_PAGE_COLUMNS).join(
        kept_launches(index), PRODUCT_COL, "semi"
    )


def get_unobservable_products(index: DataFrame) -> DataFrame:
    """Return products that aren't observable yet, with the number of days from launch to the dataset end."""
    days_observed = calendar_days(
        F.unix_millis("launch_date"), F.unix_millis("dataset_end")
    ).alias("days_observed")
    return index.filter("NOT observable_55d").select(
        PRODUCT_COL, "launch_date", "reviews_28d", "eligible", days_observed
    )


def _reconcile_products(index: DataFrame, reviews: DataFrame) -> DataFrame:
    """Aggregate the index and curated reviews per product, using a full outer join to retain mismatches."""
    index_stats = index.groupBy(PRODUCT_COL).agg(
        *aliased_columns(
            index_rows="count(*)",
            eligible_rows="count_if(eligible)",
            kept_rows="count_if(keep_product)",
            null_traction="count_if(traction_flag IS NULL)",
            early="max(reviews_28d) FILTER (WHERE keep_product)",
            future="max(future_reviews_28d) FILTER (WHERE keep_product)",
        )
    )
    review_stats = reviews.groupBy(PRODUCT_COL).agg(
        *aliased_columns(
            review_rows="count(*)",
            min_day="min(day_from_launch)",
            max_day="max(day_from_launch)",
        )
    )
    return index_stats.join(review_stats, PRODUCT_COL, "full")


def quality_report(index: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return a one-row report of retention, key integrity and review counts for the index and curated reviews."""
    distribution_exprs = {}
    for window in ("early", "future"):
        distribution_exprs[f"{window}_min"] = f"min({window})"
        percentiles = (
            f"percentile_approx({window}, array(0.5D, 0.95D), {_PERCENTILE_ACCURACY})"
        )
        distribution_exprs |= {
            f"{window}_p50": f"{percentiles}[0]",
            f"{window}_p95": f"{percentiles}[1]",
        }
    return _reconcile_products(index, reviews).agg(
        *aliased_columns(
            total_products="coalesce(sum(index_rows), 0)",
            kept_products="coalesce(sum(kept_rows), 0)",
            pct_kept="coalesce(100 * try_divide(sum(kept_rows), sum(index_rows)), 0)",
            duplicate_keys="count_if(index_rows > 1)",
            orphan_reviews="coalesce(sum(review_rows) FILTER (WHERE coalesce(kept_rows, 0) = 0), 0)",
            **distribution_exprs,
        )
    )


def sanity_checks(index: DataFrame, reviews: DataFrame, pages: DataFrame) -> DataFrame:
    """Return a one-row report of the grain, day range and consistency of the three curated tables."""
    page_counts = pages.groupBy(PRODUCT_COL).agg(F.count("*").alias("page_rows"))
    checks = aliased_columns(
        index_rows="coalesce(sum(index_rows), 0)",
        review_rows="coalesce(sum(review_rows), 0)",
        meta_rows="coalesce(sum(page_rows), 0)",
        index_products="count(index_rows)",
        review_products="count(review_rows)",
        eligible_without_reviews="count_if(eligible_rows > 0 AND review_rows IS NULL)",
        kept_without_meta="count_if(kept_rows > 0 AND page_rows IS NULL)",
        null_traction="coalesce(sum(null_traction), 0)",
        min_day="min(min_day)",
        max_day="max(max_day)",
        min_reviews="min(review_rows)",
        max_reviews="max(review_rows)",
    )
    return (
        _reconcile_products(index, reviews)
        .join(page_counts, PRODUCT_COL, "full")
        .agg(*checks)
    )
