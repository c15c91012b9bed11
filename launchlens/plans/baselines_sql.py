"""The baseline queries in DuckDB SQL."""

from launchlens.plans.inputs_sql import (
    EARLY_REVIEWS,
    STANDARD_TEXT,
    average_rank,
    quantiles,
    with_sentiment,
)
from launchlens.plans.launch_features_sql import (
    EARLY_ACTIVITY_FEATURES,
    EARLY_SENTIMENT_FEATURES,
    SUCCESS_LABELS,
)

_PRODUCT_SENTIMENT = f"""(
    SELECT parent_asin, success_label, sentiment_mean_28d, round(sentiment_mean_28d, 9) AS tone
    FROM ({EARLY_SENTIMENT_FEATURES}) JOIN ({SUCCESS_LABELS}) USING (parent_asin)
)"""


def _safe_ratio(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


_SUMMARY_QUANTILES = {
    f"sentiment_{name}": index / 4
    for index, name in enumerate(["min", "q1", "median", "q3", "max"])
}

SENTIMENT_BY_SUCCESS = f"""
SELECT success_label, count(*) AS products, {quantiles("sentiment_mean_28d", _SUMMARY_QUANTILES)}
FROM {_PRODUCT_SENTIMENT} GROUP BY success_label
"""

# The normal tail probability is integrated numerically, using the midpoint rule from z to z + 10.
SENTIMENT_RANK_SUM_TEST = f"""
WITH ranked AS (SELECT *, {average_rank("tone")} AS place, count(*) OVER (PARTITION BY tone) AS tied FROM {_PRODUCT_SENTIMENT}),
test AS (
    SELECT count(*) FILTER (success_label = 1) AS n_success, count(*) FILTER (success_label = 0) AS n_other,
        median(tone) FILTER (success_label = 1) AS median_success,
        median(tone) FILTER (success_label = 0) AS median_other,
        CASE WHEN n_other > 0 THEN sum(place) FILTER (success_label = 1) - n_success * (n_success + 1) / 2 END AS u,
        CASE WHEN max(tied) < count(*) THEN (abs(u - n_success * n_other / 2) - 0.5)
            / sqrt(n_success * n_other / 12 * (count(*) + 1 - sum(tied * tied - 1) / (count(*) * (count(*) - 1))))
        END AS z
    FROM ranked
), tails AS (
    SELECT *, (SELECT sum(exp(-pow(z + (step + 0.5) / 1e5, 2) / 2)) / 1e5 * sqrt(2 / pi())
        FROM range(1000000) AS steps(step)) AS p
    FROM test
)
SELECT * EXCLUDE (p), CASE WHEN p > 1 THEN 1 WHEN p < 1e-300 THEN 0 ELSE p END AS p_value FROM tails
"""

RATING_SENTIMENT_GRID = f"""
SELECT floor(avg_rating_28d * 2) / 2 AS rating_from,
    CASE WHEN tone >= 0.05 THEN 'positive' WHEN tone <= -0.05 THEN 'negative' ELSE 'neutral' END AS polarity,
    count(*) AS products, avg(sentiment_mean_28d) AS mean_sentiment, avg(success_label) AS success_rate
FROM {_PRODUCT_SENTIMENT} JOIN ({EARLY_ACTIVITY_FEATURES}) USING (parent_asin) GROUP BY rating_from, polarity
"""

SENTIMENT_RULE_SWEEP = f"""
SELECT threshold, count(*) FILTER (tone > threshold AND success_label = 1) AS tp,
    count(*) FILTER (tone > threshold AND success_label = 0) AS fp,
    count(*) FILTER (tone <= threshold AND success_label = 1) AS fn,
    {_safe_ratio("tp", "tp + fp")} AS "precision", {_safe_ratio("tp", "tp + fn")} AS recall,
    avg((tone > threshold)::INT) AS flagged_share
FROM (SELECT unnest([0.4, 0.5, 0.6, 0.7, 0.8])::DOUBLE AS threshold) LEFT JOIN {_PRODUCT_SENTIMENT} ON true GROUP BY threshold
"""

RULE_CLASSIFICATION_REPORT = f"""
WITH predicted AS MATERIALIZED (SELECT success_label AS truth, (tone > 0.6)::INT AS guess FROM {_PRODUCT_SENTIMENT}),
classes AS (
    SELECT class, count(*) FILTER (truth = class) AS support,
        count(*) FILTER (truth = class AND guess = class) AS correct,
        {_safe_ratio("correct", "count(*) FILTER (guess = class)")} AS p, {_safe_ratio("correct", "support")} AS r,
        {_safe_ratio("2 * p * r", "p + r")} AS f1
    FROM (SELECT unnest([0, 1]) AS class) LEFT JOIN predicted ON true GROUP BY class
), entries AS (
    SELECT 'class_' || class AS entry, p AS "precision", r AS recall, f1, support FROM classes
    UNION ALL SELECT 'macro_avg', avg(p), avg(r), avg(f1), sum(support)::BIGINT FROM classes
    UNION ALL SELECT 'weighted_avg',
        {", ".join(_safe_ratio(f"sum({name} * support)", "sum(support)") for name in ("p", "r", "f1"))},
        sum(support)::BIGINT FROM classes
)
SELECT *, (SELECT coalesce(avg((truth = guess)::INT), 0) FROM predicted) AS accuracy FROM entries
"""

# The next two queries require the CTEs `scores` (name, parent_asin, success_label, score) and `names`.
_AUC_METRICS = """
SELECT name, count(success_label) AS products, count(*) FILTER (success_label = 1) AS successes,
    avg(precision_here) FILTER (success_label = 1) AS pr_auc,
    (sum(place) FILTER (success_label = 1) - successes * (successes + 1) / 2)
        / nullif(successes * (products - successes), 0) AS roc_auc
FROM names LEFT JOIN (
    SELECT *, avg(success_label) OVER (PARTITION BY name ORDER BY score DESC NULLS LAST) AS precision_here,
        rank() OVER (PARTITION BY name ORDER BY score NULLS FIRST)
            + (count(*) OVER (PARTITION BY name, score) - 1) / 2 AS place
    FROM scores
) USING (name) GROUP BY name
"""
_METRICS_AT_K = f"""
SELECT name, k, least(k, count(place))::INT AS k_used, count(*) FILTER (success_label = 1 AND place <= k) AS hits,
    {_safe_ratio("hits", "k_used")} AS "precision", {_safe_ratio("hits", "sum(success_label)")} AS recall,
    coalesce(avg(success_label), 0) AS base_rate, {_safe_ratio('"precision"', "base_rate")} AS lift
FROM (SELECT name, unnest([20, 50, 70, 100, 150, 250, 500]) AS k FROM names) LEFT JOIN (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY score DESC NULLS LAST, parent_asin) AS place FROM scores
) USING (name) GROUP BY name, k
"""
_SIGNALS = f"""
WITH names AS (SELECT unnest(['rating', 'volume']) AS name), scores AS (
    SELECT unnest(['rating', 'volume']) AS name, unnest([avg_rating_28d, reviews_28d]) AS score,
        parent_asin, success_label
    FROM ({EARLY_ACTIVITY_FEATURES}) JOIN ({SUCCESS_LABELS}) USING (parent_asin)
)"""

RANKING_METRICS_AT_K = (
    f"{_SIGNALS} SELECT * RENAME (name AS signal) FROM ({_METRICS_AT_K})"
)

RANKING_AUC = f"{_SIGNALS} SELECT * RENAME (name AS signal) FROM ({_AUC_METRICS})"

_SOURCE_TEXT = (
    f"CASE name WHEN 'body_only' THEN right(text, 500) ELSE {STANDARD_TEXT} END"
)

TITLE_SENTIMENT_COMPARISON = f"""
WITH names AS (SELECT unnest(['title_and_body', 'body_only']) AS name), scores AS MATERIALIZED (
    SELECT name, parent_asin, success_label, round(avg(sentiment), 9) AS score
    FROM {with_sentiment(f"(SELECT * FROM {EARLY_REVIEWS}, names)", _SOURCE_TEXT)} JOIN ({SUCCESS_LABELS}) USING (parent_asin)
    GROUP BY name, parent_asin, success_label
)
SELECT name AS text_source, products, pr_auc, roc_auc, "precision" AS precision_at_100
FROM ({_AUC_METRICS}) JOIN ({_METRICS_AT_K}) USING (name) WHERE k = 100
"""
