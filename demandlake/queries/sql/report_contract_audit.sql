WITH files AS (
    SELECT
        file_id, area_id, source_url, header_line_no,
        if(list_contains(header, 'Area Demand'), [], ['demand_mw'])
            || if(list_contains(header, 'Market Demand'), [], ['market_demand_mw']) AS missing,
        count(*) FILTER (line_no > header_line_no AND trim(line, ' ') <> '') AS filled
    FROM ${report_lines}
    GROUP BY ALL
)
SELECT
    file_id, area_id, source_url,
    CASE
        WHEN header_line_no IS NULL THEN 'no_header'
        WHEN len(missing) > 0 THEN 'missing_columns'
        ELSE 'ok'
    END AS status,
    header_line_no,
    if(header_line_no IS NULL, NULL, missing) AS missing_columns,
    if(header_line_no IS NULL, NULL, filled) AS data_lines
FROM files
