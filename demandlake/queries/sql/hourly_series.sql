SELECT area_id, ts, demand_mw, market_demand_mw, ingested_at
FROM hourly_readings
WHERE demand_mw IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY area_id, ts ORDER BY ingested_at DESC, reading_id DESC) = 1
