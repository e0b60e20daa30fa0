WITH bounds AS (
    SELECT area_id, quantile_cont(demand_mw - baseline_demand_mw, [0.05, 0.95]) AS offsets
    FROM ${split_hours}
    WHERE usable AND split = 'validation'
    GROUP BY area_id
)
SELECT
    area_id, ts,
    lag_168h AS forecast_demand_mw,
    lag_168h + offsets[1] AS lower_90_mw,
    lag_168h + offsets[2] AS upper_90_mw
FROM ${future_features} LEFT JOIN bounds USING (area_id)
WHERE area_id IN (SELECT area_id FROM ${input} GROUP BY area_id HAVING count(*) >= 168)
