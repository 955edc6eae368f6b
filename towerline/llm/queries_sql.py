"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

# Brute force: compares every pair of lines that share a word, without the similarity join's pruning.
LINE_DEDUP = r"""
WITH split AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) - 1 AS number
    FROM (SELECT DISTINCT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), lines AS (
    SELECT *, row_number() OVER (ORDER BY doc_id, number) AS place,
           list_distinct(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS words
    FROM split
), postings AS (
    SELECT place, len(words) AS size, unnest(words) AS word FROM lines
), matched AS (
    SELECT DISTINCT later.place
    FROM postings earlier JOIN postings later USING (word)
    WHERE earlier.place < later.place
    GROUP BY earlier.place, later.place, earlier.size, later.size
    HAVING 5 * count(*) >= 4 * (earlier.size + later.size - count(*))
), cleaned AS (
    SELECT doc_id,
           count(*) FILTER (len(words) > 0) AS n_lines,
           list(number ORDER BY number) FILTER (removed) AS removed_lines,
           coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT removed), '') AS kept
    FROM (SELECT *, place IN (FROM matched) AS removed FROM lines)
    GROUP BY doc_id
)
SELECT doc_id,
       coalesce(n_lines, 0)::INTEGER AS n_lines,
       coalesce(len(removed_lines), 0)::INTEGER AS n_removed,
       coalesce(removed_lines, [])::INTEGER[] AS removed_lines,
       kept AS clean_text
FROM documents LEFT JOIN cleaned USING (doc_id)
"""
