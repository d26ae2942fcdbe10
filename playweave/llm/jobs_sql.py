"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

QUALITY_VERDICTS = r"""
WITH split AS (
    SELECT doc_id, source, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), starts AS (
    SELECT doc_id, unnest(range(1, len(words) - 6)) AS first,
           unnest([array_to_string(words[i:i + 7], ' ') FOR i IN range(1, len(words) - 6)]) AS run
    FROM split
), twins AS (
    SELECT doc_id, first FROM starts QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT place) AS n_repeat_words
    FROM (SELECT doc_id, unnest(range(first, first + 8)) AS place FROM twins) GROUP BY doc_id
), lines AS (
    SELECT doc_id, source, line, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS words,
           regexp_replace(regexp_replace(lower(line), '[^\pL\pN]+', '', 'g'), '[0-9]+', '0', 'g')
               AS normal
    FROM (SELECT doc_id, source, unnest(string_split(text, chr(10))) AS line FROM split)
), spread AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, normal) AS holders,
           count(DISTINCT doc_id) OVER (PARTITION BY source) AS documents,
           normal <> '' AND (holders > 100 OR holders > 5 AND holders > 1e-2 * documents) AS removed
    FROM lines
), by_lines AS (
    SELECT doc_id,
           count(*) FILTER (words > 0) - count(DISTINCT line) FILTER (words > 0) AS n_dup_lines,
           count(*) FILTER (removed) AS n_removed_lines,
           coalesce(sum(words) FILTER (NOT removed), 0)::BIGINT AS n_words_left
    FROM spread GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       n_dup_lines, coalesce(repeats.n_repeat_words, 0) AS n_repeat_words,
       n_words < 20 OR 100 * coalesce(repeats.n_repeat_words, 0) > 30 * n_words AS base_failed,
       NOT base_failed AND n_words_left >= 10 AND n_words_left >= 3e-1 * n_words AS kept,
       n_removed_lines, n_words_left
FROM split JOIN by_lines USING (doc_id) LEFT JOIN repeats USING (doc_id)
"""

URL_VERDICTS = r"""
WITH rules(domain, prefix, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 2) AS path
    FROM pages
)
SELECT page_id, host, path, domain || prefix AS rule,
       coalesce(verdict, if(list_has_any(
           regexp_split_to_array(string_split(host, '@')[-1], '[^a-z]+'),
           string_split('ads adserver bets betting casino pills poker porn viagra warez xxx', ' ')
       ), 'block', 'allow')) AS verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

REPEATED_LINES_REPORT = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), judged AS (
    SELECT *, length(key) >= 20 AND count(DISTINCT doc_id) OVER same >= 3
              AND doc_id < max(doc_id) OVER same AS dropped
    FROM keyed WINDOW same AS (PARTITION BY key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""
