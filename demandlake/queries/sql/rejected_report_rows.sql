SELECT DISTINCT
    file_id, line_no, area_id, date_text, hour_text, market_text, demand_text, source_url,
    ingested_at, reason
FROM ${typed_lines(loaded_lines)}
WHERE reason IS NOT NULL
