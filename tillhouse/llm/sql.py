"""DuckDB SQL reference implementations of the exact corpus queries."""

from tillhouse.llm.quality import STOP_WORDS

_STOP_WORDS = ", ".join(f"'{word}', '{word.capitalize()}'" for word in STOP_WORDS)
_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_UPPER = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ'"
_LOWER = "'abcdefghijklmnopqrstuvwxyz'"

DOCUMENT_QUALITY = rf"""
WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS body, {_WORDS} AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts),
windows AS (
    SELECT doc_id, place, list(word) OVER ahead AS run FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 7 FOLLOWING)
    QUALIFY len(run) = 8),
repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
         unnest(range(place, place + 8)) AS span(covered)
    GROUP BY doc_id),
counts AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(repeats.n, 0) AS n_repeat_words,
           len([word FOR word IN words IF word IN ({_STOP_WORDS})]) AS n_stop_words,
           len(lines) AS n_lines,
           len([line FOR line IN lines IF regexp_matches(line, '^\s*[-*•‣◦]\s')]) AS n_bullets,
           len([line FOR line IN lines IF regexp_matches(line, '(\.\.\.|…) *$')]) AS n_ellipses
    FROM parts LEFT JOIN repeats USING (doc_id)),
judged AS (
    SELECT *, [rule FOR rule IN [
        if(n_words NOT BETWEEN 20 AND 100000, 'length', NULL),
        if(n_words = 0 OR word_chars NOT BETWEEN 3 * n_words AND 10 * n_words, 'word_length', NULL),
        if(10 * n_symbols > n_words, 'symbols', NULL),
        if(n_words = 0 OR 25 * n_stop_words < n_words, 'stop_words', NULL),
        if(10 * n_repeat_words > 3 * n_words, 'repeated_words', NULL),
        if(10 * n_dup_lines > 3 * n_lines, 'repeated_lines', NULL),
        if(10 * n_bullets > 9 * n_lines, 'bullet_lines', NULL),
        if(10 * n_ellipses > 3 * n_lines, 'ellipsis_lines', NULL)
    ] IF rule IS NOT NULL] AS failed_rules
    FROM counts)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       len(failed_rules) = 0 AS kept, failed_rules
FROM judged
"""

PAGE_URL_VERDICTS = f"""
WITH rules(verdict, host, path) AS (VALUES
    ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
    ('block', 'net', '/es/'), ('block', 'net', '/fr/')),
addresses AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_UPPER}, {_LOWER})
               AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, a.host, a.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM addresses a LEFT JOIN rules r
  ON ends_with('.' || a.host, '.' || r.host) AND starts_with(a.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, {_WORDS} AS words
    FROM (SELECT doc_id, translate(text, {_UPPER}, {_LOWER}) AS text FROM documents)),
shingles AS (
    SELECT DISTINCT doc_id, shingle
    FROM (SELECT doc_id, unnest(if(len(words) = 1, words,
              [words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))])) AS shingle
          FROM split)),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM split LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
links AS (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n + b.n - shared)),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION SELECT doc_id, other FROM reach JOIN links ON one = reached)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n
"""

REPEATED_PASSAGE_REMOVAL = f"""
WITH words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, {_WORDS} AS words FROM documents)),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS run FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 49 FOLLOWING)
    QUALIFY count(*) OVER ahead = 50),
removed AS (
    SELECT DISTINCT doc_id, covered AS place, true AS gone
    FROM (SELECT doc_id, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY run)),
         unnest(range(place, place + 50)) AS span(covered))
SELECT doc_id, count(word) AS n_words, count(gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (gone IS NULL), ''))
           AS kept_sha256
FROM documents LEFT JOIN words USING (doc_id) LEFT JOIN removed USING (doc_id, place)
GROUP BY doc_id
"""
