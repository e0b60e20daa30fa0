-- Each text without the lines that stand on five or more, and over 2%, of its source's documents.
WITH pages AS MATERIALIZED (
    SELECT
        row_number() OVER () AS page,
        count(*) OVER (PARTITION BY source) AS site_pages,
        doc_id,
        source,
        string_split(text, chr(10)) AS lines
    FROM documents
),
lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM (
        SELECT page, source, site_pages, unnest(lines) AS line, generate_subscripts(lines, 1) AS n
        FROM pages
    )
),
judged AS (
    SELECT
        *,
        count(DISTINCT page) OVER (PARTITION BY source, content) AS line_pages,
        content <> '' AND line_pages >= 5 AND 100 * line_pages > 2 * site_pages AS dropped
    FROM lines
),
cleaned AS (
    SELECT
        page,
        coalesce(string_agg(line, chr(10) ORDER BY n) FILTER (NOT dropped), '') AS text,
        count(*) FILTER (dropped) AS n_lines_dropped
    FROM judged
    GROUP BY page
)
SELECT doc_id, source, text, coalesce(n_lines_dropped, 0) AS n_lines_dropped
FROM pages LEFT JOIN cleaned USING (page)
