SELECT
    area_id,
    count(*) AS scored_hours,
    avg(abs(error)) AS mae_mw,
    sqrt(avg(error * error)) AS rmse_mw,
    if(bool_or(demand_mw = 0), NULL, 100 * avg(abs(error / nullif(demand_mw, 0)))) AS mape_percent,
    CASE
        WHEN count(DISTINCT demand_mw) > 1 THEN 1 - avg(error * error) / var_pop(demand_mw)
        WHEN max(abs(error)) = 0 THEN 1
        ELSE 0
    END AS r2
FROM ${input}
GROUP BY area_id
