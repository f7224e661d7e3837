"""Reference implementations of selected queries in DuckDB SQL, used by the tests to verify query results."""

QUALITY_REPORT = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), words AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts
), triples AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS triple
    FROM words WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
), twins AS (
    SELECT doc_id, place FROM triples WHERE triple IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT place + shift) AS n_covered FROM twins, range(3) shifts(shift) GROUP BY doc_id
), measured AS (
    SELECT *, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n_covered, 0) AS n_repeat_words
    FROM texts LEFT JOIN repeats USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
       NOT base_failed
           AND word_chars BETWEEN 3 * n_words AND 10 * n_words
           AND 4 * n_symbols <= n_words
           AND 5 * len(list_filter(words, lambda word: NOT regexp_matches(word, '\pL'))) <= n_words
           AND (10 * n_dup_lines <= 3 * len(lines) OR n_dup_lines < 5)
           AND 10 * len(list_filter(lines, lambda line: regexp_matches(line, '(\.\.\.|…)[ \t\r]*$'))) <= 3 * len(lines)
           AND 10 * len(list_filter(lines, lambda line: regexp_matches(line, '^[ \t]*[-*•]'))) <= 9 * len(lines) AS kept
FROM measured
"""

# Verdicts for pages that declare no aliases, where the result depends only on the rules.
RULE_VERDICTS = r"""
WITH rules(domain, prefix, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), urls AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1) AS written_host,
           translate(written_host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule,
       coalesce(arg_max(verdict, length(domain || prefix)), 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
GROUP BY page_id, host, path
"""

SIMILARITY_LINK_COUNTS = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
           regexp_extract_all(lowered, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, len(words) AS n_words, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
           string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS s
    FROM words QUALIFY place <= greatest(n_words - 3, 1)
), sizes AS MATERIALIZED (
    SELECT doc_id, count(DISTINCT s) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT src, dst, shared, a.n + b.n - shared AS either
    FROM (SELECT a.doc_id AS src, b.doc_id AS dst, count(*) AS shared FROM shingles a JOIN shingles b USING (s)
          GROUP BY ALL)
    JOIN sizes a ON a.doc_id = src JOIN sizes b ON b.doc_id = dst
    WHERE 100 * shared >= 85 * either
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, dst FROM reached JOIN links ON src = other
)
SELECT doc_id, n AS n_shingles, (SELECT min(other) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
       coalesce((SELECT min(dst) FROM links WHERE src = doc_id AND shared = either), doc_id) AS set_id,
       (SELECT count(*) FROM links WHERE src = doc_id AND dst != src) AS n_links
FROM sizes
"""
SIMILARITY_COMPONENTS = f"SELECT * EXCLUDE (n_links) FROM ({SIMILARITY_LINK_COUNTS})"

INFILLING_REPORT = """
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS body, length(body) AS n,
           list_transform([1, 9, 17, 25], lambda place: ('0x' || substr(sha256('1:' || doc_id), place, 8))::BIGINT) AS h
    FROM documents
), cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS low, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
           CASE WHEN n = 0 OR regexp_matches(body, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
                WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
), marked AS (
    SELECT *, '<P>' || substr(body, 1, low) AS p, '<M>' || substr(body, low + 1, high - low) AS m,
           '<S>' || substr(body, high + 1) AS s
    FROM cut
)
SELECT doc_id, n, form, IF(form = 'plain', NULL, low) AS prefix_chars,
       IF(form = 'plain', NULL, high - low) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN p || s || m WHEN 'spm' THEN s || p || m ELSE body END) AS output_sha256,
       sha256(body) AS restored_sha256
FROM marked
"""
