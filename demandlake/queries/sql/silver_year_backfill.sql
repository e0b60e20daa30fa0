SELECT area_id, ts, date, hour, market_demand_mw, demand_mw, source_url
FROM ${ranked_lines(loaded_lines)}
WHERE year(date) = 2025 OR ingested_at < '2026-01-10'
QUALIFY by_source = min(by_source) OVER (PARTITION BY area_id, ts)
