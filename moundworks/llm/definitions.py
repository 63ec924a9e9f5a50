"""Independent DuckDB SQL reference implementations of selected text queries, over the data directory's tables."""

URL_VERDICTS_SQL = r"""
WITH rules(rule_host, rule_path, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
           ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), located AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM located LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule_host) DESC, length(rule_path) DESC) = 1
"""

RULE_VERDICTS_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), phrases AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER along || ' ' || lead(word, 2) OVER along AS phrase
    FROM placed WINDOW along AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS covered
    FROM (FROM phrases WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
         range(3) AS steps(step)
    GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed
           AND word_chars BETWEEN 2 * n_words AND 15 * n_words
           AND 100 * n_symbols <= 10 * n_words
           AND 100 * len(regexp_extract_all(whole, '\p{Lu}')) <= 50 * word_chars
           AND 100 * len([word FOR word IN words IF NOT regexp_matches(word, '\p{L}')]) <= 30 * n_words
           AND 100 * n_dup_lines <= 50 * len(lines)
           AND 100 * len(regexp_extract_all(whole, '(?m)(\.\.\.|…)\r?$')) <= 30 * len(lines) AS kept
FROM split LEFT JOIN repeats USING (doc_id)
"""
