"""The variant queries in DuckDB SQL."""

from launchlens.plans.inputs_sql import (
    REVIEWS,
    SPACE,
    STORE_GROUPS,
    correlation,
    nan_to_null,
    quantiles,
    with_sentiment,
)

_REVIEWS_WITH_LAUNCH = f"""(
    SELECT *, min(timestamp) OVER (PARTITION BY asin) AS launch, ((timestamp - launch) // 86400000)::INT AS day,
        year(epoch_ms(launch)) >= 2013 AND day <= 90 AS in_window, concat(title, ' ', text) AS review
    FROM {REVIEWS}
)"""
_WINDOW_REVIEWS = f"(SELECT * FROM {_REVIEWS_WITH_LAUNCH} WHERE in_window)"
_RATINGS = f"""(
    SELECT asin, first(parent_asin ORDER BY timestamp, parent_asin) AS parent_asin, count(*) AS review_count_90d,
        avg(rating) AS avg_rating
    FROM {_WINDOW_REVIEWS} GROUP BY asin
)"""


def _round_half_even_sql(dividend: str, divisor: str) -> str:
    hundredths = f"(100 * {dividend} // {divisor})"
    twice_remainder = f"2 * (100 * {dividend} % {divisor})"
    increment = f"CASE WHEN {twice_remainder} = {divisor} THEN {hundredths} % 2 ELSE ({twice_remainder} > {divisor})::INT END"
    return f"({hundredths} + {increment}) / 100"


VARIANT_VELOCITY_90D = f"""
SELECT asin, count(*) AS total_reviews_90d, count(*) FILTER (day <= 7) AS week1_reviews,
    count(*) FILTER (day BETWEEN 8 AND 30) AS week2_4_reviews,
    count(*) FILTER (day BETWEEN 31 AND 60) AS month2_reviews,
    count(*) FILTER (day >= 61) AS month3_reviews, week2_4_reviews - week1_reviews AS momentum_shift,
    {_round_half_even_sql("count(*)", "13")} AS reviews_per_week,
    {_round_half_even_sql("100 * week1_reviews", "count(*)")} AS early_momentum_pct, avg(gap) AS avg_days_between_reviews
FROM (SELECT asin, day, day - lag(day) OVER (PARTITION BY asin ORDER BY day) AS gap FROM {_WINDOW_REVIEWS}) GROUP BY asin
"""

_STAR_COUNTS = ", ".join(
    f"count(*) FILTER (rating = {star}) AS count_{star}_star" for star in range(1, 6)
)
_STAR_PERCENTS = ", ".join(
    f"100 * avg((rating = {star})::INT) FILTER (rating IN (1, 2, 3, 4, 5)) AS pct_{star}_star"
    for star in range(1, 6)
)

VARIANT_RATING_PROFILE_90D = f"""
SELECT asin, avg(rating) AS avg_rating, stddev_samp(rating) AS std_rating, min(rating) AS min_rating,
    max(rating) AS max_rating, median(rating) AS median_rating, {_STAR_COUNTS}, {_STAR_PERCENTS},
    count(*) AS total_reviews, count(*) FILTER (verified_purchase) AS verified_purchase_count,
    avg(verified_purchase::INT) AS verified_purchase_mean, 100 * verified_purchase_mean AS pct_verified_purchase
FROM {_WINDOW_REVIEWS} GROUP BY asin
"""

VARIANT_TEXT_FEATURES_90D = f"""
SELECT asin, avg(length(review)) AS avg_review_length, stddev_samp(length(review)) AS std_review_length,
    avg(len(regexp_extract_all(review, '[^{SPACE}]+'))) AS avg_word_count,
    100 * avg((length(review) >= 260)::INT) AS pct_detailed_reviews, avg(sentiment) AS mean_sentiment,
    stddev_samp(sentiment) AS std_sentiment, min(sentiment) AS min_sentiment, max(sentiment) AS max_sentiment,
    max_sentiment - min_sentiment AS sentiment_range, 100 * avg((sentiment > 0.5)::INT) AS pct_positive,
    100 * avg((sentiment < -0.5)::INT) AS pct_negative
FROM {with_sentiment(_WINDOW_REVIEWS, "review")} GROUP BY asin
"""

VARIANT_COUNT_DISTRIBUTION = f"""
SELECT review_count_90d, count(*) AS variants, 100 * variants / sum(variants) OVER () AS pct,
    100 * sum(variants) OVER (ORDER BY review_count_90d) / sum(variants) OVER () AS cumulative_pct
FROM {_RATINGS} GROUP BY review_count_90d
"""

VARIANT_SUCCESS_TIERS = f"""
SELECT *, quantile_cont(CASE WHEN review_count_90d BETWEEN 3 AND 9 THEN avg_rating END, 0.75) OVER () AS niche_cut,
    CASE WHEN review_count_90d >= 10 AND avg_rating >= 4 THEN 'High Engagement'
        WHEN review_count_90d BETWEEN 3 AND 9 AND avg_rating >= niche_cut - 1e-9 THEN 'Niche'
        ELSE 'Unsuccessful' END AS label,
    (label <> 'Unsuccessful')::INT AS is_successful
FROM {_RATINGS}
"""

BUILD_VARIANT_DATASET = f"""
SELECT * FROM (SELECT asin, parent_asin, label, is_successful FROM ({VARIANT_SUCCESS_TIERS}))
JOIN ({VARIANT_VELOCITY_90D}) USING (asin)
JOIN ({VARIANT_RATING_PROFILE_90D}) USING (asin)
JOIN ({VARIANT_TEXT_FEATURES_90D}) USING (asin)
"""

BUILD_MERGED_VARIANT_DATASET = f"""
SELECT asin, label, total_reviews_90d, avg_rating, coalesce(std_rating, median(std_rating) OVER ()) AS std_rating,
    coalesce(std_sentiment, median(std_sentiment) OVER ()) AS std_sentiment,
    coalesce(avg_days_between_reviews, 90) AS avg_days_between_reviews,
    coalesce(std_review_length, 0) AS std_review_length, main_category, store_group,
    {nan_to_null("average_rating")} AS lifetime_avg_rating, lifetime_avg_rating - avg_rating AS rating_early_vs_lifetime,
    ln(1 + CASE WHEN rating_number >= 0 THEN rating_number END) AS lg_lifetime_reviews,
    rating_number / total_reviews_90d AS review_growth_rate
FROM ({BUILD_VARIANT_DATASET}) LEFT JOIN {STORE_GROUPS} USING (parent_asin)
"""

SUCCESS_TIER_BREAKDOWN = f"""
WITH labelled AS MATERIALIZED ({VARIANT_SUCCESS_TIERS}),
tiers(tier, low, high) AS (VALUES ('high', 10, 1e18), ('low', 3, 9), ('all', 0, 1e18))
SELECT tier, count(asin) AS variants, count(*) FILTER (is_successful = 1) AS successes,
    100 * variants / (SELECT nullif(count(*), 0) FROM labelled) AS pct_of_variants,
    100 * avg(is_successful) AS success_pct_of_tier,
    100 * successes / (SELECT nullif(count(*), 0) FROM labelled) AS success_pct_of_all
FROM tiers LEFT JOIN labelled ON review_count_90d BETWEEN low AND high GROUP BY tier
"""

ENGAGEMENT_TIER_PERCENTILES = f"""
WITH tiers(tier, low, high) AS (VALUES ('high', 7, 1e18), ('low', 2, 6), ('least', 1, 1))
SELECT tier, count(asin) AS variants,
    {quantiles("avg_rating", {f"rating_p{p}": p / 100 for p in (38, 75, 80, 85, 90)})}
FROM tiers LEFT JOIN {_RATINGS} ON review_count_90d BETWEEN low AND high GROUP BY tier
"""

RATING_STABILISATION = f"""
WITH rated AS MATERIALIZED {_RATINGS}, brackets(bracket, low, high) AS (VALUES
    ('3-5', 3, 5), ('6-9', 6, 9), ('10-14', 10, 14), ('15-19', 15, 19), ('20-29', 20, 29), ('30+', 30, 1e18))
SELECT bracket, count(asin) AS variants, 100 * variants / (SELECT nullif(count(*), 0) FROM rated) AS pct_of_variants,
    avg(avg_rating) AS mean_rating, {quantiles("avg_rating", {"median_rating": 0.5, "p75_rating": 0.75})},
    100 * count(*) FILTER (avg_rating = 5) / nullif(variants, 0) AS pct_perfect
FROM brackets LEFT JOIN rated ON review_count_90d BETWEEN low AND high GROUP BY bracket
"""

LAUNCH_WINDOW_DISTRIBUTION = f"""
WITH periods(period, first_day, last_day) AS (VALUES
    ('Week 1', 0, 7), ('Days 8-30', 8, 30), ('Days 31-60', 31, 60), ('Days 61-90', 61, 90), ('Days 91-180', 91, 180),
    ('Days 181-365', 181, 365), ('Year 2+', 366, 1e18))
SELECT period, first_day, count(day) AS review_count,
    100 * review_count / (SELECT nullif(count(*), 0) FROM reviews) AS pct
FROM periods LEFT JOIN {_REVIEWS_WITH_LAUNCH} ON day BETWEEN first_day AND last_day GROUP BY period, first_day
"""

ESTABLISHED_MARKET_SUMMARY = f"""
SELECT count(*) AS total_reviews, count(DISTINCT asin) AS total_variants, count(*) FILTER (day < 0) AS negative_days,
    count(*) FILTER (in_window) AS window_reviews, count(DISTINCT asin) FILTER (in_window) AS window_variants,
    100 * avg(in_window::INT) AS pct_window, epoch_ms(min(launch) FILTER (in_window)) AS first_launch,
    epoch_ms(max(launch) FILTER (in_window)) AS last_launch, max(day) FILTER (in_window) AS max_day,
    quantile_cont(length(review)::DOUBLE, 0.75) FILTER (in_window) AS length_p75
FROM {_REVIEWS_WITH_LAUNCH}
"""

VARIANT_REVIEW_STATS = f"""
SELECT asin, count(*) AS row_count, count(rating) AS review_count, avg(rating) AS rating_mean,
    min(rating) AS rating_min, max(rating) AS rating_max, stddev_samp(rating) AS rating_std,
    rating_max - rating_min AS rating_range, sum(helpful_vote)::BIGINT AS helpful_total,
    max(helpful_vote) AS helpful_max, avg(helpful_vote) AS helpful_avg,
    helpful_total / nullif(review_count, 0) AS helpful_ratio, count(*) FILTER (verified_purchase) AS verified_count,
    avg(verified_purchase::INT) AS verified_mean
FROM {REVIEWS} GROUP BY asin
"""

HELPFUL_ENGAGEMENT_SPLIT = f"""
WITH sides(engagement, side) AS (VALUES ('high', 1), ('low', -1))
SELECT engagement, count(asin) AS variants, avg(rating_mean) AS avg_rating, avg(rating_std) AS avg_rating_std,
    avg(review_count) AS avg_review_count
FROM sides LEFT JOIN ({VARIANT_REVIEW_STATS}) ON sign(helpful_ratio - 1) = side GROUP BY engagement
"""

_MEASURES = [
    "rating_mean",
    "rating_std",
    "review_count",
    "helpful_avg",
    "helpful_total",
    "verified_mean",
]

VARIANT_STAT_CORRELATIONS = f"""
WITH measures AS (SELECT unnest({_MEASURES}) AS measure),
long AS MATERIALIZED (
    SELECT asin, unnest({_MEASURES}) AS measure, unnest([{", ".join(_MEASURES)}]) AS v FROM ({VARIANT_REVIEW_STATS})
), figures AS (
    SELECT a.measure AS measure_a, b.measure AS measure_b, count(*) AS n, {correlation("a.v", "b.v")} AS pearson
    FROM long a JOIN long b USING (asin) WHERE a.v IS NOT NULL AND b.v IS NOT NULL GROUP BY a.measure, b.measure
)
SELECT measure_a, measure_b, coalesce(n, 0) AS variants, pearson
FROM (SELECT a.measure AS measure_a, b.measure AS measure_b FROM measures a, measures b)
LEFT JOIN figures USING (measure_a, measure_b)
"""
