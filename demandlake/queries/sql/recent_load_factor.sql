SELECT
    area_id,
    count(*) AS day_count,
    min(date) AS first_date,
    max(date) AS last_date,
    avg(load_factor) AS load_factor_30d
FROM (
    FROM ${daily_demand}
    QUALIFY row_number() OVER (PARTITION BY area_id ORDER BY date DESC) <= 30
)
GROUP BY area_id
