"""The launch feature queries in DuckDB SQL."""

from launchlens.operators.launch_features import FEATURES, OUTCOMES
from launchlens.plans.inputs_sql import (
    EARLY_REVIEWS,
    INDEX,
    KEPT_REVIEWS,
    SCORED_EARLY_REVIEWS,
    histogram,
    quantiles,
)

EARLY_ACTIVITY_FEATURES = f"""
SELECT parent_asin, count(*) AS reviews_28d, count(DISTINCT review_date::DATE) AS active_days_28d,
    count(*) FILTER (day_from_launch <= 6) AS reviews_7d, count(*) FILTER (day_from_launch <= 13) AS reviews_14d,
    sum(helpful_vote)::BIGINT AS helpful_sum_28d, count(*) / 28 AS reviews_per_day_28d,
    reviews_7d / count(*) AS share_reviews_7d, reviews_14d / count(*) AS share_reviews_14d,
    avg(rating) AS avg_rating_28d, stddev_samp(rating) AS std_rating_28d,
    count(*) FILTER (rating <= 2) / count(*) AS low_star_share_28d, avg(helpful_vote) AS helpful_mean_28d,
    avg((helpful_vote > 0)::INT) AS helpful_share_pos_28d, avg(verified_purchase::INT) AS verified_rate_28d
FROM {EARLY_REVIEWS} GROUP BY parent_asin
"""

EARLY_STAR_SHARES = f"""
SELECT parent_asin, {", ".join(f"avg((rating = {star})::INT) AS share_{star}star_28d" for star in range(1, 6))},
    share_1star_28d + share_2star_28d AS neg_share_28d, share_3star_28d AS neu_share_28d,
    share_4star_28d + share_5star_28d AS pos_share_28d, pos_share_28d - neg_share_28d AS net_rating_balance_28d,
    pos_share_28d + neg_share_28d AS rating_polarity_28d, share_1star_28d + share_5star_28d AS extreme_polarity_28d,
    2 * least(pos_share_28d, neg_share_28d) AS div_rating_28d
FROM {EARLY_REVIEWS} GROUP BY parent_asin
"""

EARLY_TREND_SLOPES = f"""
SELECT parent_asin,
    CASE WHEN count(DISTINCT day_from_launch) FILTER (rating IS NOT NULL) > 1
        THEN regr_slope(rating, day_from_launch) ELSE 0 END AS rating_slope_28d,
    CASE WHEN count(DISTINCT day_from_launch) > 1
        THEN regr_slope(sentiment, day_from_launch) ELSE 0 END AS sentiment_slope_28d,
    (count(*) >= 3)::INT AS rating_trend_enough_reviews, (count(*) >= 3)::INT AS sentiment_trend_enough_reviews
FROM {SCORED_EARLY_REVIEWS} GROUP BY parent_asin
"""

EARLY_SENTIMENT_FEATURES = f"""
SELECT parent_asin, avg(sentiment) AS sentiment_mean_28d, stddev_samp(sentiment) AS sentiment_std_28d,
    {quantiles("sentiment", {"sentiment_p05_28d": 0.05, "sentiment_p95_28d": 0.95})},
    avg((polarity = 'positive')::INT) AS pct_pos_28d, avg((polarity = 'negative')::INT) AS pct_neg_28d,
    avg((polarity = 'neutral')::INT) AS pct_neu_28d
FROM {SCORED_EARLY_REVIEWS} GROUP BY parent_asin
"""

SUCCESS_LABELS = f"""
SELECT parent_asin, count(*) FILTER (day_from_launch >= 28) AS future_reviews_28d,
    avg(rating) FILTER (day_from_launch >= 28) AS future_avg_rating,
    avg(coalesce(rating <= 2, false)::INT) FILTER (day_from_launch >= 28) AS future_low_star_rating,
    future_avg_rating - avg(rating) FILTER (day_from_launch <= 27) AS rating_delta,
    coalesce(abs(rating_delta) <= 0.5 + 1e-9, false)::INT AS rating_stability,
    (future_reviews_28d > 0)::INT AS traction_label,
    coalesce(traction_label = 1 AND rating_stability = 1 AND future_avg_rating > 3.5, false)::INT AS success_label
FROM {KEPT_REVIEWS} WHERE day_from_launch <= 55 GROUP BY parent_asin
"""

BUILD_MODEL_TABLE = f"""
SELECT * FROM (SELECT parent_asin, keep_product, eligible, observable_55d FROM {INDEX})
JOIN ({EARLY_ACTIVITY_FEATURES}) USING (parent_asin)
JOIN ({EARLY_STAR_SHARES}) USING (parent_asin)
JOIN ({EARLY_SENTIMENT_FEATURES}) USING (parent_asin)
JOIN ({EARLY_TREND_SLOPES}) USING (parent_asin)
JOIN ({SUCCESS_LABELS}) USING (parent_asin)
"""

MODEL_TABLE_NULL_PROFILE = f"WITH model AS MATERIALIZED ({BUILD_MODEL_TABLE})" + " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, count(*) AS row_count, count(*) - count({column}) AS missing_count,
        100 * avg(({column} IS NULL)::INT) AS pct_missing
    FROM model""" for column in (*FEATURES, *OUTCOMES)
)

LABEL_BALANCE = f"WITH labelled AS MATERIALIZED ({SUCCESS_LABELS})" + " UNION ALL ".join(
    f"""
    SELECT '{label}' AS label_name, count(*) FILTER ({label} = 1) AS positives,
        count(*) FILTER ({label} = 0) AS negatives, avg({label}) AS positive_rate
    FROM labelled"""
    for label in ("success_label", "traction_label", "rating_stability")
)

LABEL_PREVALENCE_BY_COHORT = f"""
SELECT launch_year, min_reviews, count(*) AS products, avg(traction_label) AS traction_rate,
    avg(success_label) AS success_rate
FROM ({SUCCESS_LABELS}) JOIN {INDEX} USING (parent_asin)
JOIN (SELECT unnest([3, 5, 7, 10]) AS min_reviews) ON reviews_28d >= min_reviews GROUP BY launch_year, min_reviews
"""

_FUTURE_COUNTS = f"SELECT future_reviews_28d AS v FROM {INDEX} WHERE keep_product"

FUTURE_TRACTION_HISTOGRAM = f"""
{histogram("all", _FUTURE_COUNTS, 50, "products")}
UNION ALL {histogram("below_20", f"{_FUTURE_COUNTS} AND v < 20", 20, "products")}
"""

STANDARDISED_FEATURE_MATRIX = f"""
WITH wide AS (SELECT parent_asin, COLUMNS(* EXCLUDE (parent_asin))::DOUBLE FROM ({EARLY_ACTIVITY_FEATURES})),
long AS (FROM wide UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (parent_asin))))),
filled AS (
    SELECT parent_asin, feature, CASE WHEN launch_year <= 2020 THEN 'train' ELSE 'test' END AS split,
        value IS NULL AS was_missing,
        coalesce(value, median(CASE WHEN launch_year <= 2020 THEN value END) OVER (PARTITION BY feature))
            AS filled_value
    FROM long JOIN {INDEX} USING (parent_asin)
), trained AS (
    SELECT feature, avg(filled_value) AS mean, stddev_pop(filled_value) AS deviation,
        count(DISTINCT filled_value) AS levels
    FROM filled WHERE split = 'train' GROUP BY feature
)
SELECT filled.*, CASE WHEN levels = 1 THEN 0 ELSE (filled_value - mean) / deviation END AS scaled_value
FROM filled LEFT JOIN trained USING (feature)
"""
