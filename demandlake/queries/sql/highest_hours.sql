SELECT
    area_id, ts,
    row_number() OVER (PARTITION BY area_id ORDER BY round(demand_mw) DESC, ts)::INT AS position,
    round(demand_mw) AS demand_mw,
    round(market_demand_mw) AS market_demand_mw
FROM (SELECT * EXCLUDE (position) FROM ${top_peak_hours})
QUALIFY position <= 20
