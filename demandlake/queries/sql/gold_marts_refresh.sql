SELECT mart, area_id, count(*) AS row_count, sum(summed) AS demand_sum_mw, max(top) AS highest_mw
FROM (
    SELECT 'daily_demand', area_id, average_demand_mw, peak_demand_mw
    FROM ${daily_demand(silver_refresh)}
    UNION ALL
    SELECT 'monthly_demand', area_id, average_demand_mw, peak_demand_mw
    FROM ${monthly_demand(silver_refresh)}
    UNION ALL
    SELECT 'hourly_profile', area_id, average_demand_mw, p90_demand_mw
    FROM ${hourly_profile(silver_refresh)}
    UNION ALL
    SELECT 'top_peak_hours', area_id, demand_mw, demand_mw
    FROM ${top_peak_hours(silver_refresh)}
) AS marts (mart, area_id, summed, top)
GROUP BY mart, area_id
