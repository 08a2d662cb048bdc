"""DuckDB equivalents of the corpus queries that can be expressed in SQL. Tables are referenced by name."""

EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       row_number() OVER (PARTITION BY plain ORDER BY doc_id) = 1 AS kept, sha256(plain) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS plain FROM documents)
WHERE doc_id IS NOT NULL
WINDOW same AS (PARTITION BY plain)
"""
