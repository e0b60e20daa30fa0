SELECT area_id, ts, date, hour, market_demand_mw, demand_mw, source_url, ingested_at
FROM ${ranked_lines(chosen_report_lines)}
WHERE by_ingest = 1
