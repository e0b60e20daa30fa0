SELECT
    area_id, ts, demand_mw,
    predicted_mw AS predicted_demand_mw,
    baseline_demand_mw,
    predicted_mw + lower_residual_mw AS lower_90_mw,
    predicted_mw + upper_residual_mw AS upper_90_mw,
    abs(error) AS absolute_error_mw
FROM ${scored_hours} LEFT JOIN ${residual_bounds} USING (area_id)
WHERE split = 'test'
