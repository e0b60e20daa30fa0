SELECT
    area_id, ts, demand_mw,
    hour(ts)::INT AS hour,
    (isodow(ts) - 1)::INT AS day_of_week,
    month(ts)::INT AS month,
    dayofyear(ts)::INT AS day_of_year,
    (isodow(ts) > 5)::INT AS is_weekend,
    sin(2 * pi() * hour(ts) / 24) AS hour_sin,
    cos(2 * pi() * hour(ts) / 24) AS hour_cos,
    sin(2 * pi() * day_of_week / 7) AS week_sin,
    cos(2 * pi() * day_of_week / 7) AS week_cos,
    lag(demand_mw, 24) OVER by_time AS lag_24h,
    lag(demand_mw, 48) OVER by_time AS lag_48h,
    lag(demand_mw, 168) OVER by_time AS lag_168h,
    if(count(demand_mw) OVER a_day = 24, avg(demand_mw) OVER a_day, NULL) AS rolling_mean_24h_safe,
    if(count(demand_mw) OVER a_week = 168, avg(demand_mw) OVER a_week, NULL)
        AS rolling_mean_168h_safe
FROM ${input}
WINDOW
    by_time AS (PARTITION BY area_id ORDER BY ts),
    a_day AS (PARTITION BY area_id ORDER BY ts ROWS BETWEEN 47 PRECEDING AND 24 PRECEDING),
    a_week AS (PARTITION BY area_id ORDER BY ts ROWS BETWEEN 191 PRECEDING AND 24 PRECEDING)
