"""The catalog queries in DuckDB SQL."""

from launchlens.plans.inputs_sql import (
    KEPT_PRODUCTS,
    REVIEWS,
    STORE_GROUPS,
    histogram,
    nan_to_null,
    quantiles,
)
from launchlens.plans.launch_features_sql import SUCCESS_LABELS

CATALOG_COVERAGE = """
WITH products AS (
    SELECT count(DISTINCT asin) AS variants, parent_asin IN (SELECT parent_asin FROM product_meta) AS has_page
    FROM reviews GROUP BY parent_asin
)
SELECT count(*) AS reviewed_products, (SELECT count(DISTINCT asin) FROM reviews) AS reviewed_variants,
    (SELECT count(DISTINCT user_id) FROM reviews) AS reviewers, (SELECT count(*) FROM product_meta) AS meta_products,
    count(*) FILTER (has_page) AS matched_products, count(*) FILTER (NOT has_page) AS without_meta,
    (SELECT count(*) FROM product_meta ANTI JOIN reviews USING (parent_asin)) AS without_reviews,
    count(*) FILTER (variants > 1) AS multi_variant_products, 100 * avg(has_page::INT) AS match_pct,
    100 * avg((variants > 1)::INT) AS multi_variant_pct
FROM products
"""

UNMATCHED_PRODUCTS = """
SELECT parent_asin, 'product_meta' AS missing_from, count(*) AS review_count
FROM reviews ANTI JOIN product_meta USING (parent_asin) GROUP BY parent_asin
UNION ALL SELECT parent_asin, 'reviews', 0 FROM product_meta ANTI JOIN reviews USING (parent_asin)
"""

CATEGORY_MIX = f"""
WITH populations AS (
    SELECT 'all' AS population, * FROM product_meta
    UNION ALL SELECT 'reviewed', * FROM product_meta SEMI JOIN reviews USING (parent_asin)
    UNION ALL SELECT 'kept', * FROM product_meta WHERE parent_asin IN {KEPT_PRODUCTS}
)
SELECT population, main_category, count(*) AS products,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY population) AS pct_of_population,
    100 * avg((price IS NULL OR isnan(price))::INT) AS pct_price_missing,
    100 * avg((store IS NULL)::INT) AS pct_store_missing
FROM populations WHERE main_category IS NOT NULL GROUP BY population, main_category
"""

_MEASURES = [
    "avg_rating_reviews",
    "rating_counts",
    "average_rating",
    "rating_number",
    "rating_gap",
    "rating_count_gap",
]

META_RECONCILIATION = f"""
WITH observed AS (SELECT parent_asin, avg(rating) AS stars, count(*) AS n FROM {REVIEWS} GROUP BY parent_asin),
pages AS (SELECT parent_asin, {nan_to_null("average_rating")} AS shown, rating_number FROM product_meta),
long AS (
    SELECT parent_asin, unnest({_MEASURES}) AS measure,
        unnest([stars, n, shown, rating_number, stars - shown, rating_number - n]) AS v
    FROM observed LEFT JOIN pages USING (parent_asin)
)
SELECT measure, count(v) AS products, count(parent_asin) - count(v) AS missing_count, avg(v) AS mean_value,
    stddev_samp(v) AS std_value, min(v) AS min_value,
    {quantiles("v", {f"p{point}": point / 100 for point in (50, 75, 90, 95, 99)})}, max(v) AS max_value
FROM (SELECT unnest({_MEASURES}) AS measure) LEFT JOIN long USING (measure) GROUP BY measure
"""

META_COMPLETENESS_SIGNALS = """
SELECT parent_asin, coalesce(NOT isnan(price), false) AS price_available,
    CASE WHEN NOT price_available THEN NULL WHEN price <= 5 THEN 0 WHEN price <= 10 THEN 1 WHEN price <= 20 THEN 2
        WHEN price <= 50 THEN 3 WHEN price <= 100 THEN 4 ELSE 5 END AS price_bucket,
    coalesce(len(features), 0)::INT AS feature_count, feature_count > 0 AS has_features,
    coalesce(list_sum([length(entry) FOR entry IN description]), 0)::BIGINT AS description_chars,
    description_chars > 0 AS has_description, coalesce(cardinality(details), 0)::INT AS detail_count,
    details['Brand'] AS brand
FROM product_meta
"""

_DETAILS = """(
    SELECT parent_asin, unnest(map_keys(details)) AS detail_key, unnest(map_values(details)) AS v FROM product_meta
)"""

DETAILS_KEY_COVERAGE = f"""
SELECT detail_key, sum(n)::BIGINT AS products, 100 * products / (SELECT count(*) FROM product_meta) AS pct_of_products,
    count(v) AS distinct_values, first(v ORDER BY n DESC, v) FILTER (v IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (v IS NOT NULL), 0) AS top_value_products
FROM (SELECT detail_key, v, count(*) AS n FROM {_DETAILS} GROUP BY detail_key, v) GROUP BY detail_key
"""

DETAIL_VALUE_GROUPS = f"""
WITH widest AS (SELECT detail_key FROM {_DETAILS} GROUP BY detail_key ORDER BY count(*) DESC, detail_key LIMIT 5)
SELECT parent_asin, detail_key, CASE WHEN coalesce(v, '') = '' THEN 'Unknown'
    WHEN count(*) OVER (PARTITION BY detail_key, v) < 10 THEN 'Other' ELSE v END AS value_group
FROM (SELECT parent_asin, detail_key FROM product_meta, widest) LEFT JOIN {_DETAILS} USING (parent_asin, detail_key)
"""

META_ONE_HOT_ENCODING = f"""
WITH grouped AS MATERIALIZED {STORE_GROUPS}, names AS (
    SELECT list_sort(list(DISTINCT store_group)) AS stores,
        coalesce(list_sort(list(DISTINCT main_category) FILTER (main_category IS NOT NULL)), []) AS sections
    FROM grouped
)
SELECT parent_asin, store_group, [(entry = store_group)::INT FOR entry IN stores] AS store_flags,
    [(entry IS NOT DISTINCT FROM main_category)::INT FOR entry IN sections] AS category_flags
FROM grouped, names
"""

_STORE_SIZES = f"""
SELECT count(*) AS v FROM product_meta WHERE store IS NOT NULL AND parent_asin IN {KEPT_PRODUCTS} GROUP BY store
"""

STORE_SIZE_DISTRIBUTION = f"SELECT v AS products_per_store, count(*) AS stores FROM ({_STORE_SIZES}) GROUP BY v"

STORE_SIZE_HISTOGRAM = (
    f"SELECT * EXCLUDE (segment) FROM {histogram('all', _STORE_SIZES, 50, 'stores')}"
)

LARGEST_STORES = """
SELECT store, count(*) AS products, (row_number() OVER (ORDER BY products DESC, store))::INT AS store_rank,
    100 * products / (SELECT count(*) FROM product_meta) AS pct_of_products
FROM product_meta WHERE store IS NOT NULL GROUP BY store QUALIFY store_rank <= 25
"""

SUCCESS_BY_PRICE_BUCKET = f"""
SELECT price_bucket, count(*) AS products, min({nan_to_null("price")}) AS min_price, max({nan_to_null("price")}) AS max_price,
    avg(success_label) AS success_rate
FROM ({SUCCESS_LABELS}) LEFT JOIN product_meta USING (parent_asin)
LEFT JOIN ({META_COMPLETENESS_SIGNALS}) USING (parent_asin) GROUP BY price_bucket
"""
