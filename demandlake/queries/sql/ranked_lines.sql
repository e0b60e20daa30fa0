-- The distinct valid lines, ranked within their hour by each of the two precedence rules.
SELECT
    * REPLACE (trunc(hour)::INT AS hour),
    row_number() OVER (
        PARTITION BY area_id, ts
        ORDER BY source_url DESC, ingested_at DESC, file_id DESC, line_no DESC
    ) AS by_source,
    row_number() OVER (
        PARTITION BY area_id, ts
        ORDER BY ingested_at DESC, source_url DESC, file_id DESC, line_no DESC
    ) AS by_ingest
FROM (SELECT DISTINCT * FROM ${typed_lines} WHERE reason IS NULL)
