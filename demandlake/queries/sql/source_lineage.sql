SELECT
    area_id, source_url,
    count(DISTINCT file_id) AS fetches,
    count(*) AS line_count,
    count(*) FILTER (by_source IS NULL) AS invalid_lines,
    count(*) FILTER (by_source > 1) AS superseded_lines,
    count(*) FILTER (by_source = 1) AS silver_lines,
    min(ts) FILTER (by_source = 1) AS first_ts,
    max(ts) FILTER (by_source = 1) AS last_ts
FROM (SELECT DISTINCT * FROM report_rows)
LEFT JOIN ${ranked_lines(loaded_lines)} USING (file_id, line_no, area_id, source_url)
GROUP BY area_id, source_url
