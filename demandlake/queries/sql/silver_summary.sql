SELECT
    area_id,
    count(*) AS row_count,
    min(ts) AS start_timestamp,
    max(ts) AS end_timestamp,
    count(*) - count(demand_mw) AS missing_demand,
    count(DISTINCT ts) AS distinct_timestamps
FROM ${silver_refresh}
GROUP BY area_id
