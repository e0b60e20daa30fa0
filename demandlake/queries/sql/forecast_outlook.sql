SELECT
    area_id, ts,
    round(predicted_mw + sign(predicted_mw) * 1e-9) AS forecast_demand_mw,
    round(low + sign(low) * 1e-9) AS lower_90_mw,
    round(high + sign(high) * 1e-9) AS upper_90_mw
FROM (
    SELECT *, predicted_mw + lower_residual_mw AS low, predicted_mw + upper_residual_mw AS high
    FROM ${upcoming_predictions} LEFT JOIN ${residual_bounds} USING (area_id)
)
ORDER BY area_id, ts
