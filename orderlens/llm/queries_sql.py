"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

REPEATED_LINES = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), numbered AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split
), keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS line_key
    FROM numbered
), judged AS (
    SELECT *, length(line_key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY line_key) AS goes
    FROM keyed
)
SELECT
    doc_id,
    count(*) AS n_lines,
    count(*) FILTER (goes) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM judged
GROUP BY doc_id
"""

EXACT_DUPLICATES = """
SELECT
    doc_id,
    max(doc_id) OVER same_text AS keep_id,
    count(*) OVER same_text AS group_size,
    doc_id = max(doc_id) OVER same_text AS kept,
    sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""

REPEATED_PASSAGES = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), passages AS (
    SELECT *, if(count(*) OVER ahead = 50, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM numbered
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), compared AS (
    SELECT *, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS copied
    FROM passages
), judged AS (
    SELECT *, bool_or(copied) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS goes
    FROM compared
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(*) FILTER (goes) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""
