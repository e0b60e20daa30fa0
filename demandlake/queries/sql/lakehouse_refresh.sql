SELECT table_name, area_id, count(*) AS row_count, sum(summed) AS demand_sum_mw
FROM (
    SELECT 'silver', area_id, demand_mw FROM ${catalog_silver}
    UNION ALL
    SELECT 'bronze', area_id, NULL FROM ${chosen_report_lines}
    UNION ALL
    SELECT 'gold_daily', area_id, average_demand_mw FROM ${daily_demand(catalog_silver)}
    UNION ALL
    SELECT 'gold_hourly_profile', area_id, average_demand_mw FROM ${hourly_profile(catalog_silver)}
    UNION ALL
    SELECT 'gold_peak_hours', area_id, demand_mw FROM ${top_peak_hours(catalog_silver)}
    UNION ALL
    SELECT 'gold_forecast', area_id, NULL FROM ${forecast_hours(catalog_silver)}
) AS published (table_name, area_id, summed)
GROUP BY table_name, area_id
