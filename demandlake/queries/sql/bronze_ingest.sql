SELECT
    file_id, line_no, area_id,
    fields[1] AS date_text,
    fields[2] AS hour_text,
    fields[list_position(header, 'Market Demand')] AS market_text,
    fields[list_position(header, 'Area Demand')] AS demand_text,
    source_url, ingested_at
FROM ${report_lines}
WHERE list_has_all(header, ['Market Demand', 'Area Demand'])
    AND line_no > header_line_no
    AND trim(line, ' ') <> ''
