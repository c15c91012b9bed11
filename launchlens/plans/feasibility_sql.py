"""The feasibility queries in DuckDB SQL."""

from launchlens.plans.inputs_sql import INDEX, with_launch_dates, quantiles

PRODUCT_COVERAGE_STATS = f"""
SELECT parent_asin, min(review_date)::DATE AS launch_date, max(review_date)::DATE AS last_review_date,
    max(day_from_launch) AS days_coverage, count(*) AS total_reviews,
    count(*) FILTER (day_from_launch <= 27) AS reviews_28d,
    count(*) FILTER (day_from_launch BETWEEN 28 AND 55) AS reviews_future_28d,
    reviews_future_28d > 0 AS label_window_presence, days_coverage >= 55 AS labelable
FROM {with_launch_dates("reviews")} GROUP BY parent_asin
"""

LABEL_FEASIBILITY = f"""
SELECT count(*) AS products, count(*) FILTER (reviews_28d > 0) AS with_early,
    count(*) FILTER (label_window_presence) AS with_future, count(*) FILTER (labelable) AS labelable_products,
    avg(reviews_28d) AS early_mean, stddev_samp(reviews_28d) AS early_std, min(reviews_28d) AS early_min,
    max(reviews_28d) AS early_max,
    {quantiles("reviews_28d", {f"early_p{percentile}": percentile / 100 for percentile in (50, 75, 90, 95, 99)})}
FROM ({PRODUCT_COVERAGE_STATS})
"""

ELIGIBILITY_THRESHOLD_SWEEP = f"""
SELECT min_reviews, count(*) FILTER (reviews_28d >= min_reviews) AS eligible_products,
    count(*) FILTER (reviews_28d >= min_reviews AND labelable) AS labelable_products,
    100 * eligible_products / nullif(count(parent_asin), 0) AS pct_eligible,
    100 * labelable_products / nullif(count(parent_asin), 0) AS pct_labelable
FROM (SELECT unnest([1, 2, 3, 5, 7, 10]) AS min_reviews) LEFT JOIN ({PRODUCT_COVERAGE_STATS}) ON true
GROUP BY min_reviews
"""

LAUNCH_YEAR_COHORTS = f"""
SELECT year(launch_date)::INT AS launch_year, count(*) AS products, 100 * avg((reviews_28d >= 3)::INT) AS pct_ge3_early,
    100 * avg(labelable::INT) AS pct_labelable, median(reviews_28d::DOUBLE) AS median_early_reviews,
    median(reviews_28d::DOUBLE) FILTER (reviews_28d > 3) AS median_early_reviews_gt3,
    CASE WHEN launch_year <= 2013 THEN 'sparse' WHEN launch_year <= 2020 THEN 'stable'
        WHEN launch_year <= 2022 THEN 'short_follow_up' ELSE 'partial' END AS era
FROM ({PRODUCT_COVERAGE_STATS}) GROUP BY launch_year
"""

CURATION_FUNNEL = " UNION ALL ".join(
    f"""SELECT '{stage}' AS stage, count(*) FILTER ({predicate}) AS products,
        100 * products / nullif(count(*), 0) AS pct_of_products,
        100 * avg(low_traction_flag) FILTER ({predicate}) AS pct_low_traction
    FROM {INDEX}"""
    for stage, predicate in (
        ("reviewed", "true"),
        ("observable", "observable_55d"),
        ("eligible", "eligible"),
        ("kept", "eligible AND observable_55d"),
    )
)
