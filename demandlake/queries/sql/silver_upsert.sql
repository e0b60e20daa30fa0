SELECT
    area_id, ts, date, hour, market_demand_mw, demand_mw, source_url,
    CASE
        WHEN ingested_at < '2026-06-09' THEN 'kept'
        WHEN min(ingested_at) OVER (PARTITION BY area_id, ts) < '2026-06-09' THEN 'updated'
        ELSE 'inserted'
    END AS change
FROM ${ranked_lines(loaded_lines)}
QUALIFY by_source = 1
