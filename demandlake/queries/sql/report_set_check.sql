WITH expected AS (
    SELECT area_id, unnest(['2022', '2023', '2024', '2025', 'current']) AS report
    FROM (SELECT DISTINCT area_id FROM report_files)
),
landed AS (
    SELECT
        area_id, file_id, ingested_at, status = 'ok' AS accepted,
        coalesce(nullif(regexp_extract(source_url, '_([0-9]{4})\.csv$', 1), ''), 'current')
            AS report
    FROM ${report_contract_audit} JOIN report_files USING (file_id, area_id, source_url)
)
SELECT
    area_id, report,
    count(file_id) AS file_count,
    count(*) FILTER (accepted) AS accepted_count,
    max(ingested_at) FILTER (accepted) AS last_accepted_at,
    CASE WHEN accepted_count > 0 THEN 'ok' WHEN file_count = 0 THEN 'absent' ELSE 'rejected' END
        AS status
FROM expected LEFT JOIN landed USING (area_id, report)
GROUP BY area_id, report
