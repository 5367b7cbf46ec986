"""DuckDB reference queries for jobs expressible in SQL. Tests compare job output against them."""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_page
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN payload_bytes >= 100 AND page_id > first_page THEN 'revisit' ELSE 'response' END
           AS record_type,
       CASE WHEN record_type = 'revisit' THEN first_page END AS refers_to
FROM payloads
"""

EXACT_DUPLICATES = r"""
WITH texts AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS normalized
    FROM documents
)
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id IS NOT DISTINCT FROM min(doc_id) OVER equal AS kept,
       sha256(normalized) AS text_sha256
FROM texts
WINDOW equal AS (PARTITION BY normalized)
"""
