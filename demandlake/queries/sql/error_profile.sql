SELECT
    area_id,
    if(isodow(ts) > 5, 'Weekend', 'Weekday') AS day_type,
    hour(ts)::INT AS hour_of_day,
    count(*) AS scored_hours,
    avg(error) AS bias_mw,
    avg(abs(error)) AS mae_mw,
    max(abs(error)) AS worst_error_mw
FROM ${scored_hours}
GROUP BY ALL
