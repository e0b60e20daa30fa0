SELECT
    area_id,
    ts::DATE AS date,
    count(*) AS scored_hours,
    avg(abs(error)) AS mae_mw,
    sqrt(avg(error * error)) AS rmse_mw,
    avg(error) AS bias_mw
FROM ${scored_hours}
GROUP BY ALL
