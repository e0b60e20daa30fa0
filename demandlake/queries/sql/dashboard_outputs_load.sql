WITH trained AS (SELECT DISTINCT area_id FROM ${chronological_split})
SELECT output_name, area_id, count(*) AS row_count, min(ts) AS first_ts, max(ts) AS last_ts
FROM (
    SELECT 'daily_demand', area_id, date::TIMESTAMP FROM ${daily_demand}
    UNION ALL
    SELECT 'monthly_demand', area_id, NULL FROM ${monthly_demand}
    UNION ALL
    SELECT 'hourly_profile', area_id, NULL FROM ${hourly_profile}
    UNION ALL
    SELECT 'top_peak_hours', area_id, ts FROM ${top_peak_hours}
    UNION ALL
    SELECT 'forecast_evaluation', area_id, ts FROM ${chronological_split} WHERE split = 'test'
    UNION ALL
    SELECT 'next_24h_forecast', area_id, ts FROM ${forecast_hours}
    UNION ALL
    SELECT 'feature_importance', area_id, NULL FROM (SELECT *, unnest(range(14)) FROM trained)
    UNION ALL
    SELECT 'model_metrics', area_id, NULL FROM trained
    UNION ALL
    SELECT 'data_quality_report', area_id, NULL FROM ${quality_report}
) AS loaded (output_name, area_id, ts)
GROUP BY output_name, area_id
