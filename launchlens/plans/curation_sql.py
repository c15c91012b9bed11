"""The curation queries in DuckDB SQL."""

from launchlens.plans.inputs_sql import (
    INDEX,
    KEPT_PRODUCTS,
    KEPT_REVIEWS,
    SPACE,
    build_product_index,
    nan_to_null,
)

PAIR_CATEGORY_FILES = """
WITH review_files AS (
    SELECT file_name[:-7] AS category, file_name AS review_file, count(*) AS lines FROM dump_lines
    WHERE ends_with(file_name, '.jsonl') AND NOT contains(file_name, 'meta') GROUP BY file_name
), meta_files AS (
    SELECT file_name[6:-7] AS category, file_name AS meta_file, count(*) AS lines FROM dump_lines
    WHERE ends_with(file_name, '.jsonl') AND starts_with(file_name, 'meta_') GROUP BY file_name
)
SELECT category, review_file, meta_file, coalesce(review_files.lines, 0) AS review_lines,
    coalesce(meta_files.lines, 0) AS meta_lines, review_file IS NOT NULL AND meta_file IS NOT NULL AS paired
FROM review_files FULL JOIN meta_files USING (category)
"""

DUMP_LINE_QUALITY = f"""
WITH documents AS (
    SELECT file_name, CASE WHEN starts_with(file_name, 'meta_') THEN 'meta' ELSE 'reviews' END AS kind,
        regexp_full_match(line, '[{SPACE}]*') AS blank, CASE WHEN json_valid(line) THEN line END AS doc
    FROM dump_lines WHERE ends_with(file_name, '.jsonl') AND (kind = 'meta' OR NOT contains(file_name, 'meta'))
), verdicts AS (
    SELECT file_name, kind, CASE WHEN blank THEN 'blank' WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN json_type(doc, '$.parent_asin') = 'VARCHAR' AND (kind = 'meta' OR (
            json_type(doc, '$.timestamp') LIKE '%BIGINT' AND TRY_CAST(doc ->> '$.timestamp' AS BIGINT) IS NOT NULL
        )) THEN 'usable' ELSE 'incomplete' END AS verdict
    FROM documents
)
SELECT file_name, kind, count(*) AS lines, count(*) FILTER (verdict = 'usable') AS usable,
    count(*) FILTER (verdict = 'blank') AS blank, count(*) FILTER (verdict = 'malformed') AS malformed,
    count(*) FILTER (verdict = 'incomplete') AS incomplete
FROM verdicts GROUP BY file_name, kind
"""

CURATE_LAUNCH_DATASET = f"SELECT * FROM {INDEX}"

CURATED_REVIEWS = f"""
SELECT parent_asin, asin, rating, text, title, helpful_vote, verified_purchase, timestamp, review_date,
    launch_date, day_from_launch, user_id
FROM {KEPT_REVIEWS}
"""

CURATED_META = f"""
SELECT parent_asin, main_category, title, average_rating, rating_number, features, description, price, store,
    list_sort(map_entries(details)) AS details
FROM product_meta WHERE parent_asin IN {KEPT_PRODUCTS}
"""

CURATED_SANITY_CHECKS = f"""
WITH products AS {INDEX}, curated AS {KEPT_REVIEWS}, kept_pages AS ({CURATED_META}),
sizes AS (SELECT parent_asin, count(*) AS n FROM curated GROUP BY parent_asin)
SELECT count(*) AS index_rows, (SELECT count(*) FROM curated) AS review_rows,
    (SELECT count(*) FROM kept_pages) AS meta_rows, count(DISTINCT parent_asin) AS index_products,
    (SELECT count(*) FROM sizes) AS review_products,
    count(*) FILTER (eligible AND parent_asin NOT IN (SELECT parent_asin FROM sizes)) AS eligible_without_reviews,
    count(*) FILTER (keep_product AND parent_asin NOT IN (SELECT parent_asin FROM kept_pages)) AS kept_without_meta,
    count(*) FILTER (traction_flag IS NULL) AS null_traction,
    (SELECT min(day_from_launch) FROM curated) AS min_day, (SELECT max(day_from_launch) FROM curated) AS max_day,
    (SELECT min(n) FROM sizes) AS min_reviews, (SELECT max(n) FROM sizes) AS max_reviews
FROM products
"""

UNOBSERVABLE_PRODUCTS = f"""
SELECT parent_asin, launch_date, reviews_28d, eligible, (dataset_end::DATE - launch_date::DATE)::INT AS days_observed
FROM {INDEX} WHERE traction_flag IS NULL
"""

_MERGED_COLUMNS = f"""
    parent_asin, asin, user_id, timestamp, {nan_to_null("rating")} AS rating, title, helpful_vote, verified_purchase
"""

MERGE_REVIEW_FEED = f"""
WITH winners AS (
    SELECT * FROM review_feed
    QUALIFY row_number() OVER (PARTITION BY user_id, asin, timestamp ORDER BY delivery_id DESC) = 1
)
SELECT {_MERGED_COLUMNS}, 'untouched' AS status FROM reviews ANTI JOIN winners USING (user_id, asin, timestamp)
UNION ALL SELECT {_MERGED_COLUMNS}, 'updated' FROM winners SEMI JOIN reviews USING (user_id, asin, timestamp)
UNION ALL SELECT {_MERGED_COLUMNS}, 'inserted' FROM winners ANTI JOIN reviews USING (user_id, asin, timestamp)
"""

REFRESH_PRODUCT_INDEX = f"""
WITH earlier AS {INDEX}, refreshed AS {build_product_index(f"({MERGE_REVIEW_FEED})")},
unchanged AS (SELECT * EXCLUDE (dataset_end) FROM earlier INTERSECT SELECT * EXCLUDE (dataset_end) FROM refreshed)
SELECT *, CASE WHEN parent_asin IN (SELECT parent_asin FROM unchanged) THEN 'same'
    WHEN parent_asin IN (SELECT parent_asin FROM earlier) THEN 'changed' ELSE 'new' END AS change
FROM refreshed
"""
