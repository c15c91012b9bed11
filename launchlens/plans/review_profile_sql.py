"""The review profile queries in DuckDB SQL."""

from launchlens.plans.inputs_sql import (
    KEPT_REVIEWS,
    REVIEWS,
    SPACE,
    average_rank,
    correlation,
    with_launch_dates,
    histogram,
    quantiles,
)
from launchlens.sources import schemas


def _null_profile_query(table: str, column: str, type_name: str) -> str:
    is_missing = (
        f"{column} IS NULL OR isnan({column})"
        if type_name == "double"
        else f"{column} IS NULL"
    )
    size = {
        "string": f"length({column})",
        "array": f"len({column})",
        "map": f"cardinality({column})",
    }.get(type_name, "1")
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) FILTER ({is_missing}) AS missing_count, 100 * avg(({is_missing})::INT) AS pct_missing,
        count(*) FILTER ({size} = 0) AS empty_count
    FROM {table}"""


COLUMN_NULL_PROFILE = " UNION ALL ".join(
    _null_profile_query(table, field.name, field.dataType.typeName())
    for table, schema in (("reviews", schemas.REVIEWS), ("product_meta", schemas.PAGES))
    for field in schema
)

_SHARES = """count(*) AS review_count, 100 * count(*) / sum(count(*)) OVER () AS pct,
    100 * sum(count(*)) OVER ascending / sum(count(*)) OVER () AS cumulative_pct"""

RATING_DISTRIBUTION = f"""
SELECT rating, {_SHARES}, rating IN (1, 2, 3, 4, 5) AS is_valid_star
FROM {REVIEWS} WHERE rating IS NOT NULL GROUP BY rating WINDOW ascending AS (ORDER BY rating)
"""

HELPFUL_VOTE_COUNTS = f"""
SELECT helpful_vote, {_SHARES} FROM reviews GROUP BY helpful_vote WINDOW ascending AS (ORDER BY helpful_vote)
"""

RATING_BY_VERIFIED = f"""
SELECT verified_purchase, count(*) AS review_count, 100 * count(*) / sum(count(*)) OVER () AS pct_of_reviews,
    count(rating) AS rated_count, avg(rating) AS rating_mean, median(rating) AS rating_median,
    stddev_samp(rating) AS rating_std, min(rating) AS rating_min, max(rating) AS rating_max
FROM {REVIEWS} GROUP BY verified_purchase
"""

YEARLY_ACTIVITY = """
SELECT year(epoch_ms(timestamp))::INT AS review_year, count(*) AS review_count,
    epoch_ms(min(timestamp))::DATE AS first_date, epoch_ms(max(timestamp))::DATE AS last_date,
    count(DISTINCT parent_asin) FILTER (timestamp = product_launch) AS products_launched,
    count(DISTINCT asin) FILTER (timestamp = variant_launch) AS variants_launched
FROM (
    SELECT parent_asin, asin, timestamp, min(timestamp) OVER (PARTITION BY parent_asin) AS product_launch,
        min(timestamp) OVER (PARTITION BY asin) AS variant_launch
    FROM reviews
) GROUP BY review_year
"""

REVIEWER_ACTIVITY_BUCKETS = """
WITH users AS (SELECT count(*) AS n FROM reviews GROUP BY user_id), buckets(bucket, low, high) AS (VALUES
    ('1', 1, 1), ('2', 2, 2), ('3-5', 3, 5), ('6-10', 6, 10), ('11-20', 11, 20), ('21-50', 21, 50),
    ('51-100', 51, 100), ('101+', 101, 1e18))
SELECT bucket, count(n) AS reviewers, 100 * count(n) / (SELECT nullif(count(*), 0) FROM users) AS pct_of_reviewers,
    (SELECT quantile_cont(n::DOUBLE, 0.95) FROM users) AS p95_reviews
FROM buckets LEFT JOIN users ON n BETWEEN low AND high GROUP BY bucket
"""

TOP_REVIEWER_PROFILES = f"""
SELECT user_id, (row_number() OVER (ORDER BY count(*) DESC, user_id))::INT AS reviewer_rank, count(*) AS review_count,
    count(DISTINCT asin) AS variants, count(DISTINCT parent_asin) AS products,
    {quantiles("rating", {f"rating_p{p:02}": p / 100 for p in (5, 25, 50, 75, 85, 95, 99)})}
FROM {REVIEWS} GROUP BY user_id QUALIFY reviewer_rank <= 25
"""

CHOSEN_REVIEWER_PROFILE = f"""
WITH theirs AS (
    SELECT *, count(*) OVER (PARTITION BY asin) AS variant_rows,
        count(*) OVER (PARTITION BY parent_asin) AS product_rows
    FROM {REVIEWS}
    WHERE user_id = (SELECT user_id FROM reviews GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1)
)
SELECT user_id, count(*) AS review_count, 100 * count(*) / (SELECT count(*) FROM reviews) AS pct_of_reviews,
    count(DISTINCT asin) AS variants, count(DISTINCT parent_asin) AS products,
    count(DISTINCT asin) FILTER (variant_rows > 1) AS repeated_variants,
    count(DISTINCT parent_asin) FILTER (product_rows > 1) AS repeated_products,
    {quantiles("rating", {f"rating_p{p:02}": p / 100 for p in (5, 25, 50, 75, 85, 95, 99)})}
FROM theirs GROUP BY user_id
"""

TITLE_STAR_MISMATCH = """
WITH phrases(stars, phrase) AS (VALUES
    (1, 'one star'), (2, 'two star'), (3, 'three star'), (4, 'four star'), (5, 'five star'))
SELECT stars, phrase, count(title) AS titled_count,
    count(title) FILTER (rating IS DISTINCT FROM stars) AS mismatch_count
FROM phrases LEFT JOIN reviews ON lower(title) = phrase GROUP BY stars, phrase
"""

_NOT_WORD = r"[^\pL\pN_]"
_ONE_STAR = f"one[{SPACE}-]*star"
_ONE_STAR_TITLES = f"""(
    SELECT *, regexp_matches(title, '(?i)^{_NOT_WORD}*{_ONE_STAR}{_NOT_WORD}*$') AS is_strict FROM {REVIEWS}
    WHERE regexp_matches(title, '(?i)(^|{_NOT_WORD}){_ONE_STAR}($|{_NOT_WORD})')
)"""

ONE_STAR_TITLE_CONTRADICTIONS = f"""
SELECT parent_asin, user_id, timestamp, rating, title, text, is_strict
FROM {_ONE_STAR_TITLES} WHERE rating IS DISTINCT FROM 1
"""

ONE_STAR_TITLE_RATINGS = f"""
SELECT is_strict, rating, count(*) AS review_count, count(DISTINCT title) AS distinct_titles
FROM {_ONE_STAR_TITLES} GROUP BY is_strict, rating
"""

PRODUCT_REVIEW_LOOKUP = f"""
SELECT parent_asin, asin, user_id, epoch_ms(timestamp) AS review_time, day_from_launch, rating, title, text,
    helpful_vote, verified_purchase
FROM {with_launch_dates(REVIEWS)}
WHERE parent_asin = (SELECT parent_asin FROM reviews GROUP BY parent_asin ORDER BY count(*) DESC, parent_asin LIMIT 1)
"""

HELPFUL_BY_RATING = f"""
SELECT rating, count(*) AS review_count, avg(helpful_vote) AS helpful_mean,
    100 * avg((helpful_vote > 0)::INT) AS pct_with_votes
FROM {REVIEWS} WHERE rating IS NOT NULL GROUP BY rating
"""

HELPFUL_VOTE_SUMMARY = f"""
SELECT count(*) AS review_count, count(DISTINCT helpful_vote) AS distinct_values,
    100 * avg((helpful_vote = 0)::INT) AS pct_zero, min(helpful_vote) AS votes_min, max(helpful_vote) AS votes_max,
    avg(helpful_vote) AS votes_mean, stddev_samp(helpful_vote) AS votes_std,
    {quantiles("helpful_vote", {f"votes_p{p}": p / 100 for p in (25, 50, 75, 95, 99)})}
FROM reviews
"""

HELPFUL_VOTE_HISTOGRAM = f"""
{histogram("bulk", "SELECT helpful_vote AS v FROM reviews WHERE v < 13", 13, "review_count")}
UNION ALL {histogram("tail", "SELECT helpful_vote AS v FROM reviews WHERE v > 13", 100, "review_count")}
"""

_REVIEWS_WITH_AGE = f"""(
    SELECT helpful_vote,
        date_diff('second', review_date, (SELECT date_trunc('second', epoch_ms(max(timestamp))) FROM reviews))
            // 86400 AS age
    FROM {KEPT_REVIEWS}
)"""

HELPFUL_AGE_CORRELATION = f"""
SELECT count(*) AS review_count, {correlation("age", "helpful_vote")} AS pearson,
    {correlation("age_rank", "vote_rank")} AS spearman
FROM (SELECT *, {average_rank("age")} AS age_rank, {average_rank("helpful_vote")} AS vote_rank FROM {_REVIEWS_WITH_AGE})
"""

HELPFUL_BY_REVIEW_AGE = f"""
WITH buckets(low, high) AS (VALUES (1, 10), (11, 30), (31, 90), (91, 180), (181, 365), (366, 730), (731, 20000))
SELECT low || '-' || high AS age_bucket, count(age) AS review_count, avg(helpful_vote) AS helpful_mean,
    {quantiles("helpful_vote", {"helpful_median": 0.5, "helpful_p95": 0.95})},
    100 * avg((helpful_vote > 0)::INT) AS pct_helpful_pos
FROM buckets LEFT JOIN {_REVIEWS_WITH_AGE} ON age BETWEEN low AND high GROUP BY low, high
"""
