SELECT
    area_id,
    count(*) AS test_hours,
    count(*) FILTER (error < lower_residual_mw - 1e-6) AS below_hours,
    count(*) FILTER (error > upper_residual_mw + 1e-6) AS above_hours,
    100 * (test_hours - below_hours - above_hours) / test_hours AS coverage_percent,
    any_value(upper_residual_mw - lower_residual_mw) AS interval_width_mw
FROM ${scored_hours} JOIN ${residual_bounds} USING (area_id)
WHERE split = 'test'
GROUP BY area_id
