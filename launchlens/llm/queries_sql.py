"""DuckDB versions of the corpus queries that can be expressed in SQL. They expect views named after the tables."""

WARC_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY coalesce(html, '')) AS newest
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string(list_transform(range(32), lambda place: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
        ((('0x' || substr(sha1(payload), place // 8 * 10 + 1, 10))::BIGINT >> (35 - place % 8 * 5)) & 31) + 1
    ]), '') AS payload_digest,
    CASE WHEN page_id = newest THEN 'response' ELSE 'revisit' END AS record_type,
    nullif(newest, page_id) AS refers_to
FROM payloads
"""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
)"""

BENCHMARK_CONTAMINATION = f"""
WITH texts AS (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_WORDS} AS words, least(len(words), 10) AS size FROM benchmark),
windows AS (
    SELECT item_id, size,
        unnest(list_transform(range(len(words) - size + 1), lambda i: array_to_string(words[i + 1 : i + size], ' ')))
            AS phrase
    FROM items WHERE size > 0
),
phrases AS (
    SELECT doc_id, unnest(range(len(words) - size + 1)) AS start,
        unnest(list_transform(range(len(words) - size + 1), lambda i: array_to_string(words[i + 1 : i + size], ' ')))
            AS phrase
    FROM texts JOIN (SELECT DISTINCT size FROM windows) ON size <= len(words)
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        array_to_string(list_sort(list(DISTINCT item_id::VARCHAR)), ',') AS listed
    FROM (SELECT doc_id, item_id, unnest(range(start, start + size)) AS word FROM phrases JOIN windows USING (phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""
