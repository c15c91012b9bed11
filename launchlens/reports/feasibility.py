"""Label feasibility reports. ``coverage`` is the output of ``timeline.coverage_stats``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchlens.functions.numeric import aliased_columns, percent, range_label
from launchlens.operators import summaries

EARLY_PERCENTILES = (50, 75, 90, 95, 99)
MIN_REVIEW_CHOICES = (1, 2, 3, 5, 7, 10)
ERAS = {
    "sparse": (0, 2013),
    "stable": (2014, 2020),
    "short_follow_up": (2021, 2022),
    "partial": (2023, None),
}


def coverage_summary(coverage: DataFrame) -> DataFrame:
    """Return one row with the number of labelable products and the distribution of early review counts."""
    # The aggregation buffer holds one entry per distinct count; n distinct counts require at least n * n / 2 reviews.
    percentiles = F.percentile("reviews_28d", [p / 100 for p in EARLY_PERCENTILES])
    metrics = aliased_columns(
        products="count(*)",
        with_early="count_if(reviews_28d > 0)",
        with_future="count_if(label_window_presence)",
        labelable_products="count_if(labelable)",
        early_mean="avg(reviews_28d)",
        early_std="stddev_samp(reviews_28d)",
        early_min="min(reviews_28d)",
        early_max="max(reviews_28d)",
        **{f"early_p{p}": percentiles[i] for i, p in enumerate(EARLY_PERCENTILES)},
    )
    return coverage.agg(*metrics)


def threshold_sweep(
    coverage: DataFrame, thresholds: Sequence[int] = MIN_REVIEW_CHOICES
) -> DataFrame:
    """Count eligible and labelable products for each minimum number of early reviews."""

    def build_metrics(meets_threshold: Column) -> list[Column]:
        eligible = F.count_if(meets_threshold)
        labelable = F.count_if(meets_threshold & F.col("labelable"))
        return aliased_columns(
            eligible_products=eligible,
            labelable_products=labelable,
            pct_eligible=percent(eligible, F.count("*")),
            pct_labelable=percent(labelable, F.count("*")),
        )

    conditions = {
        threshold: F.col("reviews_28d") >= threshold for threshold in thresholds
    }
    return summaries.segment_report(coverage, "min_reviews", conditions, build_metrics)


def summarise_launch_cohorts(coverage: DataFrame) -> DataFrame:
    """Return the cohort size, early traction, share of labelable products and era per launch year."""
    metrics = aliased_columns(
        products="count(*)",
        pct_ge3_early="100 * count_if(reviews_28d >= 3) / count(*)",
        pct_labelable="100 * count_if(labelable) / count(*)",
        median_early_reviews="median(reviews_28d)",
        median_early_reviews_gt3="median(reviews_28d) FILTER (WHERE reviews_28d > 3)",
    )
    by_year = coverage.groupBy(F.year("launch_date").alias("launch_year"))
    return by_year.agg(*metrics).withColumn("era", range_label("launch_year", ERAS))


def eligibility_funnel(product_index: DataFrame) -> DataFrame:
    """Count the products that pass each stage of the ``keep_product`` filter.

    pct_low_traction is the share of the stage's observable products with no reviews in the outcome window.
    If it is near 0 for the kept products, the filter has left too few negative examples to train on.
    """

    def build_metrics(passes_stage: Column) -> list[Column]:
        return aliased_columns(
            products=F.count_if(passes_stage),
            pct_of_products=percent(F.count_if(passes_stage), F.count("*")),
            pct_low_traction=100
            * F.avg(F.when(passes_stage, F.col("low_traction_flag"))),
        )

    stages = {
        "reviewed": "true",
        "observable": "observable_55d",
        "eligible": "eligible",
        "kept": "keep_product",
    }
    return summaries.segment_report(
        product_index,
        "stage",
        {name: F.expr(rule) for name, rule in stages.items()},
        build_metrics,
    )
