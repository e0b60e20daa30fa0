SELECT
    area_id, day_type, hour_of_day,
    count(*) AS peak_days,
    avg(peak_demand_mw) AS average_peak_mw,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY area_id, day_type) AS share_percent
FROM (SELECT *, if(isodow(date) > 5, 'Weekend', 'Weekday') AS day_type FROM ${daily_demand})
GROUP BY area_id, day_type, hour_of_day
