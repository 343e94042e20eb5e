"""DuckDB SQL reference implementations of selected queries, without sweep algorithms or sketches."""

URL_VERDICTS = """
WITH rules(host, path, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
           ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
),
parsed AS (
    SELECT row_number() OVER () AS page, page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT p.page_id, p.host, p.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM parsed p LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY p.page ORDER BY length(r.host || r.path) DESC) = 1
"""

TEXTS_WITHOUT_BOILERPLATE = """
WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS document, doc_id, text, source, string_split(text, chr(10)) AS parts FROM documents
),
split AS (SELECT document, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM numbered),
lines AS (SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content FROM split),
originals AS (
    SELECT * FROM numbered WHERE source IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY text ORDER BY doc_id NULLS LAST, source) = 1
),
words AS (SELECT document, unnest(list_distinct(regexp_extract_all(text, '[^[:space:]]+'))) AS word FROM originals),
longest AS (SELECT document, list(word ORDER BY strlen(word) DESC, word DESC)[:32] AS words FROM words GROUP BY ALL),
credited AS (
    SELECT content, CASE WHEN len(list_intersect(words, first_value(words) OVER by_id)) >= 24
                         THEN first_value(o.source) OVER by_id ELSE o.source END AS site
    FROM lines JOIN originals o USING (document) JOIN longest USING (document) WHERE content <> ''
    WINDOW by_id AS (PARTITION BY content ORDER BY doc_id NULLS LAST, o.source, md5(text))
),
spread AS (SELECT content, count(DISTINCT site) AS sites FROM credited GROUP BY content),
marked AS (SELECT *, coalesce(sites, 0) >= 5 AS shared FROM lines LEFT JOIN spread USING (content)),
rebuilt AS (
    SELECT document, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (WHERE NOT shared), '') AS text,
           count(*) AS n_lines, count(*) FILTER (WHERE shared) AS n_removed_lines
    FROM marked GROUP BY document
)
SELECT doc_id, r.text, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed_lines, 0) AS n_removed_lines
FROM numbered LEFT JOIN rebuilt r USING (document)
"""
