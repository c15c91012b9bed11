"""DuckDB SQL for the intermediate tables, plus fragments shared by the other SQL modules.

The SQL uses the simplest implementation of each result (window functions, built-in quantiles, one row per token)
to validate the Spark plans independently. Input tables must be registered as views with the same names.
"""

from collections.abc import Mapping

SPACE = r"\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"


def nan_to_null(column: str) -> str:
    """Return a SQL expression that replaces NaN with null in a double column."""
    return f"CASE WHEN NOT isnan({column}) THEN {column} END"


def quantiles(expr: str, probabilities: Mapping[str, float]) -> str:
    return ", ".join(
        f"quantile_cont({expr}::DOUBLE, {p}::DOUBLE) AS {alias}"
        for alias, p in probabilities.items()
    )


def correlation(x: str, y: str) -> str:
    return f"CASE WHEN count(DISTINCT {x}) > 1 AND count(DISTINCT {y}) > 1 THEN corr({x}, {y}) END"


def average_rank(expr: str, partition_by: str = "true") -> str:
    tie_count = f"count(*) OVER (PARTITION BY {partition_by}, {expr})"
    return f"rank() OVER (PARTITION BY {partition_by} ORDER BY {expr}) + ({tie_count} - 1) / 2"


def histogram(segment: str, query: str, bins: int, count_alias: str) -> str:
    """Return SQL for an equal-width histogram of the query's ``v`` column, using a range join on the bin edges."""
    return f"""(
    WITH points AS ({query}),
    span AS (
        SELECT 2 * min(v)::HUGEINT - (min(v) = max(v))::INT AS low, 2 * max(v)::HUGEINT + (min(v) = max(v))::INT AS high
        FROM points HAVING count(*) > 0
    ),
    edges AS (
        SELECT bin, low * {bins} + (high - low) * bin AS first, low * {bins} + (high - low) * (bin + 1) AS next
        FROM span, range({bins}) AS numbers(bin)
    )
    SELECT '{segment}' AS segment, bin::INT AS bin, first / {2 * bins} AS bin_low, next / {2 * bins} AS bin_high,
        count(v) AS {count_alias}
    FROM edges LEFT JOIN points ON v * {2 * bins} >= first AND (v * {2 * bins} < next OR bin = {bins - 1})
    GROUP BY bin, first, next
    )"""


def with_sentiment(table: str, text: str) -> str:
    """Return SQL that scores ``text`` and adds ``sentiment`` and ``polarity`` columns to a table expression."""
    return f"""(
    WITH texts AS MATERIALIZED (SELECT *, row_number() OVER () AS text_id, coalesce({text}, '') AS input FROM {table}),
    split AS (SELECT text_id, regexp_extract_all(input, '[^{SPACE}]+') AS pieces FROM texts),
    pieces AS (SELECT text_id, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place FROM split),
    tokens AS (
        SELECT text_id, place, lower(regexp_replace(piece, '^[[:punct:]]+|[[:punct:]]+$', '', 'g')) AS token FROM pieces
    ),
    context AS (
        SELECT text_id, place, valence,
            coalesce(lag(boost, 1) OVER w, 0) + 0.95 * coalesce(lag(boost, 2) OVER w, 0)
                + 0.9 * coalesce(lag(boost, 3) OVER w, 0) AS boosts,
            coalesce(sum(negates::INT) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), 0) AS negations,
            min(CASE WHEN token = 'but' THEN place END) OVER (PARTITION BY text_id) AS turn
        FROM tokens LEFT JOIN sentiment_lexicon USING (token)
        WHERE token <> ''
        WINDOW w AS (PARTITION BY text_id ORDER BY place)
    ),
    sums AS (
        SELECT text_id, sum((valence + sign(valence) * boosts) * pow(-0.74, negations)
            * CASE WHEN place < turn THEN 0.5 WHEN place > turn THEN 1.5 ELSE 1 END) AS total
        FROM context WHERE valence <> 0 GROUP BY text_id
    ),
    stressed AS (
        SELECT texts.*, CASE WHEN abs(total) > 1e-9
            THEN total + sign(total) * 0.292 * least(4, length(input) - length(replace(input, '!', ''))) ELSE 0 END AS s
        FROM texts LEFT JOIN sums USING (text_id)
    )
    SELECT * EXCLUDE (text_id, input, s), round(s / sqrt(s * s + 15), 4) AS sentiment,
        CASE WHEN sentiment >= 0.05 THEN 'positive' WHEN sentiment <= -0.05 THEN 'negative'
            ELSE 'neutral' END AS polarity
    FROM stressed
    )"""


STANDARD_TEXT = "concat(title, '. ', right(text, 500))"

REVIEWS = f"(SELECT * REPLACE ({nan_to_null('rating')} AS rating) FROM reviews)"


def with_launch_dates(table: str) -> str:
    return f"""(
    SELECT *, date_trunc('second', epoch_ms(timestamp)) AS review_date,
        date_trunc('second', epoch_ms(min(timestamp) OVER (PARTITION BY parent_asin))) AS launch_date,
        (review_date::DATE - launch_date::DATE)::INT AS day_from_launch
    FROM {table}
    )"""


def build_product_index(table: str) -> str:
    return f"""(
    SELECT parent_asin, launch_date, year(launch_date)::INT AS launch_year,
        reviews_28d, future_reviews_28d, dataset_end,
        launch_date <= dataset_end::DATE - 55 AS observable_55d, reviews_28d >= 3 AS eligible,
        eligible AND observable_55d AS keep_product,
        CASE WHEN observable_55d THEN (future_reviews_28d > 0)::INT END AS traction_flag,
        CASE WHEN observable_55d THEN (future_reviews_28d = 0)::INT END AS low_traction_flag
    FROM (
        SELECT parent_asin, launch_date, count(*) FILTER (day_from_launch <= 27) AS reviews_28d,
            count(*) FILTER (day_from_launch BETWEEN 28 AND 55) AS future_reviews_28d,
            max(max(review_date)) OVER () AS dataset_end
        FROM {with_launch_dates(table)} GROUP BY parent_asin, launch_date
    ))"""


INDEX = build_product_index("reviews")
KEPT_PRODUCTS = f"(SELECT parent_asin FROM {INDEX} WHERE keep_product)"
KEPT_REVIEWS = (
    f"(SELECT * FROM {with_launch_dates(REVIEWS)} WHERE parent_asin IN {KEPT_PRODUCTS})"
)
EARLY_REVIEWS = f"(SELECT * FROM {KEPT_REVIEWS} WHERE day_from_launch <= 27)"
SCORED_EARLY_REVIEWS = with_sentiment(EARLY_REVIEWS, STANDARD_TEXT)

STORE_GROUPS = """(
    SELECT *, CASE WHEN store <> 'Other' AND store IN (
        SELECT store FROM product_meta WHERE store IS NOT NULL GROUP BY store ORDER BY count(*) DESC, store LIMIT 25
    ) THEN store ELSE 'Unknown' END AS store_group
    FROM product_meta
)"""
