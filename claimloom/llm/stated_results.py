"""DuckDB reference queries for the corpus results that can be expressed in SQL, run over views of the tables."""

EXACT_DUPLICATES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id,
       min(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id IS NOT DISTINCT FROM min(doc_id) OVER copies AS kept,
       sha256(text) AS text_sha256
FROM texts
WINDOW copies AS (PARTITION BY text)
"""

# Covers only the secret scan columns that are purely rule-based and do not need span offsets.
SECRET_COUNTS_SQL = r"""
WITH matches AS (
    SELECT doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(
               regexp_replace(whole, '[^\x00-\x7F]', '?', 'g'),
               '(?i)(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)', 2
           ) AS assigned
    FROM documents
)
SELECT doc_id,
       len([secret FOR secret IN assigned IF length(secret) >= 6]) AS n_assign,
       len(regexp_extract_all(whole, 'AKIA[A-Z0-9]{16,}')) AS n_access,
       len(regexp_extract_all(whole, '[0-9a-f]{24,}')) AS n_hex
FROM matches
"""
