"""DuckDB reference queries for the reports expressible in SQL, written for clarity, not scale."""

_WORDS = r"""regexp_extract_all(
    translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
)"""

SIMILAR_DOCUMENTS = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[i : i + 2], ' ')
        FOR i IN generate_series(1, greatest(len(words) - 2, sign(len(words))))
    ]) AS shingles
    FROM (SELECT doc_id, {_WORDS.format("coalesce(text, '')")} AS words FROM documents)
),
holders AS (
    SELECT doc_id, len(shingles) AS n, unnest(shingles) AS shingle FROM sets
),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM holders a JOIN holders b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n
    HAVING 100 * count(*) >= 90 * (a.n + b.n - count(*))
),
reach AS (
    SELECT doc_id, doc_id AS reached FROM sets
    UNION
    SELECT doc_id, other FROM reach JOIN links ON reached = one
)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM sets JOIN (SELECT doc_id, min(reached) AS component_id FROM reach GROUP BY ALL) USING (doc_id)
"""

SIMILAR_LINES = f"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
),
holders AS (
    SELECT doc_id, number, len(words) AS n, unnest(words) AS word
    FROM (SELECT *, list_distinct({_WORDS.format("line")}) AS words FROM lines)
),
later AS (
    SELECT DISTINCT a.doc_id, a.number, true AS removed
    FROM holders a JOIN holders b ON a.word = b.word AND 5 * a.n >= 4 * b.n AND 5 * b.n >= 4 * a.n
    WHERE b.doc_id < a.doc_id OR b.doc_id = a.doc_id AND b.number < a.number
    GROUP BY a.doc_id, a.number, a.n, b.doc_id, b.number, b.n
    HAVING 5 * count(*) >= 4 * (a.n + b.n - count(*))
)
SELECT doc_id, count(number) AS n_lines, count(removed) AS n_removed,
    CASE WHEN n_lines > 0
        THEN coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (removed IS NULL), '')
    END AS text
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN later USING (doc_id, number)
GROUP BY doc_id
"""
