"""Straightforward DuckDB reference SQL for the exact corpus queries."""

# translate() arguments that lowercase ASCII letters only.
_LOWER = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

BENCHMARK_CONTAMINATION = rf"""
WITH texts AS (
    SELECT row_number() OVER () AS number, is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), {_LOWER}), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), words AS (
    SELECT number, is_item, id, least(len(words), 10) AS width,
           unnest(words) AS word, generate_subscripts(words, 1) AS start
    FROM texts
), windows AS (
    SELECT *, list(word) OVER (
        PARTITION BY number ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS passage
    FROM words
), item_windows AS (
    SELECT id, width, passage FROM windows WHERE is_item AND len(passage) = width
), document_windows AS (
    SELECT id, start, passage[:widths.width] AS passage
    FROM windows, (SELECT DISTINCT width FROM item_windows) widths WHERE NOT is_item
), hit_words AS (
    SELECT d.id, i.id::VARCHAR AS item_id, unnest(range(start, start + width)) AS place
    FROM document_windows d JOIN item_windows i USING (passage)
), hits AS (
    SELECT id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hit_words GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(item_ids, '')) AS items_sha256,
       hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE NOT is_item
"""

URL_VERDICTS = f"""
WITH rules(rule_host, rule_path, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'),
           ('example.org', '/en/1', 'block'), ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), addresses AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_LOWER}) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM addresses LEFT JOIN rules
  ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

DOCUMENTS_WITHOUT_BOILERPLATE = r"""
WITH split AS (
    SELECT doc_id, source, unnest(string_split(text, chr(10))) AS line,
           generate_subscripts(string_split(text, chr(10)), 1) AS place
    FROM documents
), lines AS (
    SELECT *, regexp_replace(line, '^[\x09-\x0D ]+|[\x09-\x0D ]+$', '', 'g') AS content FROM split
), spread AS (
    SELECT content, content <> '' AND count(DISTINCT [source]) >= 5 AS goes
    FROM lines GROUP BY content
), cleaned AS (
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_removed,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '') AS kept
    FROM lines JOIN spread USING (content) GROUP BY doc_id
)
SELECT doc_id, kept AS text, coalesce(n_lines, 0)::INT AS n_lines,
       coalesce(n_removed, 0)::INT AS n_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
"""
