SELECT file_id, line_no, area_id, date, hour, market_demand_mw, demand_mw, source_url
FROM ${typed_lines(loaded_lines)}
