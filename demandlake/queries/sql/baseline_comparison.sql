SELECT
    forecast.* RENAME (scored_hours AS test_hours),
    baseline.mae_mw AS baseline_mae_mw,
    baseline.rmse_mw AS baseline_rmse_mw,
    baseline.mape_percent AS baseline_mape_percent,
    baseline.r2 AS baseline_r2,
    100 * (baseline.mae_mw - forecast.mae_mw) / nullif(baseline.mae_mw, 0)
        AS mae_improvement_percent
FROM ${error_metrics(compared_forecast_errors)} AS forecast
JOIN ${error_metrics(compared_baseline_errors)} AS baseline USING (area_id)
