"""DuckDB statements for the corpus queries, or the parts of them that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_NORMALIZED_WORDS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_OVERLAP = f"""
WITH items AS (SELECT item_id, {_NORMALIZED_WORDS} AS words FROM benchmark),
windows AS (
    SELECT DISTINCT item_id, least(len(words), 13) AS size,
        unnest([array_to_string(words[i:i + 12], ' ')
                FOR i IN range(1, greatest(len(words) - 12, 1) + 1)]) AS passage
    FROM items WHERE len(words) > 0
),
texts AS (SELECT doc_id, {_NORMALIZED_WORDS} AS words FROM documents),
passages AS (
    SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS first,
        unnest([array_to_string(words[i:i + size - 1], ' ')
                FOR i IN range(1, len(words) - size + 2)]) AS passage
    FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM windows)) AS size FROM texts)
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_distinct(list(item_id::VARCHAR)) AS items
    FROM (
        SELECT doc_id, item_id, unnest(range(first, first + size)) AS place
        FROM passages JOIN windows USING (passage)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(list_sort(items), ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

UNIGRAM_SCORES = rf"""
WITH tokens AS (
    SELECT doc_id, unnest(regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+') || [' ']) AS token
    FROM documents
),
counts AS (SELECT token, count(*) AS n FROM tokens GROUP BY token)
SELECT doc_id, count(*) AS n_tokens,
    sum(log10((n + 0.5) / (SELECT sum(n) + 0.5 * (count(*) + 1) FROM counts))) AS unigram_score
FROM tokens JOIN counts USING (token)
GROUP BY doc_id
"""

PAYLOAD_REVISITS = """
SELECT page_id, strlen(payload) AS payload_bytes,
    if(page_id = first, 'response', 'revisit') AS record_type, nullif(first, page_id) AS refers_to
FROM (
    SELECT page_id, coalesce(html, '') AS payload, min(page_id) OVER (PARTITION BY payload) AS first
    FROM pages
)
"""
