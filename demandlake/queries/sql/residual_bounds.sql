SELECT
    area_id,
    count(*) AS validation_hours,
    quantile_cont(error, 0.05) AS lower_residual_mw,
    quantile_cont(error, 0.95) AS upper_residual_mw
FROM ${scored_hours}
WHERE split = 'validation'
GROUP BY area_id
