-- Each area's coming hours with their 90% interval.
SELECT
    area_id,
    ts,
    round(forecast_demand_mw + sign(forecast_demand_mw) * 1e-9) AS forecast_demand_mw,
    round(lower_90_mw + sign(lower_90_mw) * 1e-9) AS lower_90_mw,
    round(upper_90_mw + sign(upper_90_mw) * 1e-9) AS upper_90_mw
FROM {source}
ORDER BY area_id, ts
