SELECT
    *,
    EXISTS (
        FROM hourly_readings AS batch
        WHERE batch.ingested_at >= '2026-06-09' AND batch.demand_mw IS NOT NULL
            AND batch.area_id = daily.area_id AND batch.ts::DATE = daily.date
    ) AS refreshed
FROM ${daily_demand} AS daily
