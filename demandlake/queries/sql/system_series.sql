SELECT 0 AS area_id, ts, sum(demand_mw) AS demand_mw, count(*) AS area_count
FROM ${hourly_series}
GROUP BY ts
