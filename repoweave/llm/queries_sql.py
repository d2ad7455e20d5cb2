"""DuckDB SQL reference queries, used in tests to verify the text job columns that have exact definitions."""

import string


def _words(text_expr: str, pattern: str = r"[^\x20\x09-\x0D]+") -> str:
    return f"regexp_extract_all(coalesce({text_expr}, ''), '{pattern}')"


_LOWERCASE_TEXT_SQL = (
    f"translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
)

TEXT_METRICS = rf"""
WITH texts AS (
    SELECT doc_id, {_words("text")} AS words, len({_words("text", "[#*$%&|<>]")}) AS n_symbols,
        [line FOR line IN string_split(coalesce(text, ''), chr(10)) IF len({_words("line")}) > 0] AS lines
    FROM documents
),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 6)) AS start,
        unnest([array_to_string(words[i:i + 7], ' ') FOR i IN range(1, len(words) - 6)]) AS content
    FROM texts
),
repeated AS (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1),
covered AS (SELECT doc_id, count(DISTINCT start + step) AS n FROM repeated, range(8) steps (step) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(coalesce(array_to_string(words, ''), '')) AS word_chars, n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""

LICENSE_PHRASES = rf"""
WITH texts AS (SELECT doc_id, {_words(_LOWERCASE_TEXT_SQL, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")} AS words FROM documents),
numbered AS (SELECT doc_id, unnest(range(len(words))) AS start, unnest(words) AS word FROM texts),
places AS (
    SELECT doc_id, start, word || ' ' || lead(word) OVER onwards AS two, lead(word, 2) OVER onwards AS third,
        CASE WHEN two = 'cc by' THEN 'cc-by'
             WHEN two = 'general public' AND third = 'license' THEN 'gpl'
             WHEN two = 'all rights' AND third = 'reserved' THEN 'reserved' END AS label
    FROM numbered WINDOW onwards AS (PARTITION BY doc_id ORDER BY start)
)
SELECT doc_id, len(words) AS n_words, count(label) AS n_base, min(start) AS first_word, max(start) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN (SELECT * FROM places WHERE label IS NOT NULL) USING (doc_id) GROUP BY doc_id, len(words)
"""

NEAR_DUPLICATE_COMPONENTS = rf"""
WITH RECURSIVE texts AS (SELECT doc_id, {_words(_LOWERCASE_TEXT_SQL)} AS words FROM documents),
numbered AS (SELECT doc_id, len(words) AS n, unnest(range(len(words))) AS start, unnest(words) AS word FROM texts),
shingles AS (
    SELECT DISTINCT doc_id,
        string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS run
    FROM numbered QUALIFY start <= greatest(n - 4, 0)
),
sizes AS (SELECT doc_id, count(run) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS src, b.doc_id AS dst, count(*) AS common FROM shingles a JOIN shingles b USING (run) GROUP BY ALL
),
links AS (
    SELECT src, dst FROM shared JOIN sizes a ON a.doc_id = src JOIN sizes b ON b.doc_id = dst
    WHERE 100 * common >= 85 * (a.size + b.size - common)
),
reached (doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, dst FROM reached JOIN links ON src = other
)
SELECT doc_id, size AS n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""
