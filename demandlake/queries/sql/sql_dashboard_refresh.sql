SELECT panel, area_id, count(*) AS row_count, sum(summed) AS value_sum
FROM (
    SELECT 'kpi_strip', area_id, peak_demand_mw FROM ${kpi_strip}
    UNION ALL
    SELECT 'daily_trend', area_id, peak_demand_mw FROM ${daily_trend}
    UNION ALL
    SELECT 'load_shape', area_id, average_demand_mw FROM ${load_shape}
    UNION ALL
    SELECT 'highest_hours', area_id, demand_mw FROM ${highest_hours}
    UNION ALL
    SELECT 'outlook', area_id, NULL FROM ${forecast_hours}
) AS panels (panel, area_id, summed)
GROUP BY panel, area_id
