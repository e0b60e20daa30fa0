SELECT
    area_id,
    count(*) AS row_count,
    strftime(min(ts), '%Y-%m-%dT%H:%M:%S') AS start_timestamp,
    strftime(max(ts), '%Y-%m-%dT%H:%M:%S') AS end_timestamp,
    count(*) - count(DISTINCT ts) AS duplicate_timestamps,
    date_diff('hour', min(ts), max(ts)) + 1 - count(DISTINCT ts) AS missing_timestamps,
    count(*) - count(demand_mw) AS missing_demand,
    count(*) - count(market_demand_mw) AS missing_market_demand,
    min(demand_mw) AS minimum_demand_mw,
    max(demand_mw) AS maximum_demand_mw
FROM ${input}
GROUP BY area_id
