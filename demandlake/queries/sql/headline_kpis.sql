SELECT
    area_id,
    mape_percent AS test_mape_percent,
    mae_improvement_percent,
    forecast_demand_mw AS next_day_peak_mw,
    load_factor_30d
FROM ${recent_load_factor}
LEFT JOIN ${baseline_comparison} USING (area_id)
LEFT JOIN ${forecast_peak} USING (area_id)
