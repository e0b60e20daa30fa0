-- Hours that show the same whole number are listed in time order.
WITH ranked AS (
    SELECT
        area_id,
        ts,
        row_number() OVER (PARTITION BY area_id ORDER BY round(demand_mw) DESC, ts) AS position,
        round(demand_mw) AS demand_mw,
        round(market_demand_mw) AS market_demand_mw
    FROM {source}
)
SELECT *
FROM ranked
WHERE position <= 20
ORDER BY area_id, position
