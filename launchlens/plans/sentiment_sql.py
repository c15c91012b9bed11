"""The sentiment queries in DuckDB SQL."""

from launchlens.plans.inputs_sql import (
    EARLY_REVIEWS,
    SCORED_EARLY_REVIEWS,
    SPACE,
    STANDARD_TEXT,
    average_rank,
    correlation,
    with_sentiment,
)


def _trim_sql(text: str) -> str:
    return f"regexp_replace(coalesce({text}, ''), '^[{SPACE}]+|[{SPACE}]+$', '', 'g')"


def _concat_text_sql(first: str, second: str) -> str:
    return _trim_sql(f"{_trim_sql(first)} || '. ' || {_trim_sql(second)}")


SENTIMENT_INPUT_TEXTS = f"""
SELECT parent_asin, user_id, timestamp, {_concat_text_sql("title", "left(text, 300)")} AS head_text,
    {_concat_text_sql("title", "right(text, 500)")} AS tail_text,
    {_concat_text_sql("title", _concat_text_sql("left(text, 250)", "right(text, 300)"))} AS mixed_text
FROM reviews
"""

REVIEW_SENTIMENT = f"""
SELECT parent_asin, user_id, timestamp, sentiment, polarity FROM {with_sentiment("reviews", STANDARD_TEXT)}
"""

_TRUNCATED_TEXT = """CASE cut WHEN 'title_only' THEN '' WHEN 'first_300' THEN left(text, 300)
    WHEN 'first_500' THEN left(text, 500) WHEN 'first_800' THEN left(text, 800) WHEN 'last_500' THEN right(text, 500)
    WHEN 'mixed' THEN concat(left(text, 250), '. ', right(text, 300)) ELSE text END"""

SENTIMENT_TRUNCATION_STUDY = f"""
WITH cuts AS (SELECT unnest(['title_only', 'first_300', 'first_500', 'first_800', 'last_500', 'mixed', 'full']) AS cut),
numbered AS MATERIALIZED (SELECT row_number() OVER () AS review, title, text FROM {EARLY_REVIEWS}),
ranked AS MATERIALIZED (
    SELECT review, cut, {average_rank("sentiment", "cut")} AS place
    FROM {with_sentiment("(SELECT * FROM numbered, cuts)", f"concat(title, '. ', {_TRUNCATED_TEXT})")}
), figures AS (
    SELECT a.cut AS input_a, b.cut AS input_b, count(*) AS n, {correlation("a.place", "b.place")} AS spearman
    FROM ranked a JOIN ranked b USING (review) GROUP BY a.cut, b.cut
)
SELECT input_a, input_b, coalesce(n, 0) AS review_count, spearman
FROM (SELECT a.cut AS input_a, b.cut AS input_b FROM cuts a, cuts b) LEFT JOIN figures USING (input_a, input_b)
"""

SENTIMENT_RATING_MISMATCH = f"""
WITH early AS MATERIALIZED {SCORED_EARLY_REVIEWS}, kinds(mismatch, stars, tone) AS (VALUES
    ('one_star_positive', [1], 'positive'), ('five_star_negative', [5], 'negative'),
    ('low_star_positive', [1, 2], 'positive'), ('high_star_negative', [4, 5], 'negative'))
SELECT mismatch, count(polarity) AS review_count,
    100 * count(polarity) / nullif((SELECT count(*) FROM early), 0) AS pct_of_early
FROM kinds LEFT JOIN early ON polarity = tone AND list_contains(stars::DOUBLE[], rating)
GROUP BY mismatch
"""

SENTIMENT_BY_RATING = f"""
SELECT rating, count(*) AS review_count, 100 * avg((polarity = 'positive')::INT) AS pct_positive,
    100 * avg((polarity = 'neutral')::INT) AS pct_neutral, 100 * avg((polarity = 'negative')::INT) AS pct_negative
FROM {SCORED_EARLY_REVIEWS} WHERE rating IS NOT NULL GROUP BY rating
"""
