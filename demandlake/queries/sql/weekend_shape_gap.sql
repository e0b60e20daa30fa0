SELECT
    area_id,
    hour(ts)::INT AS hour_of_day,
    avg(demand_mw) FILTER (isodow(ts) <= 5) AS weekday_mw,
    avg(demand_mw) FILTER (isodow(ts) > 5) AS weekend_mw,
    weekday_mw - weekend_mw AS gap_mw,
    100 * gap_mw / nullif(weekday_mw, 0) AS gap_percent
FROM ${input}
GROUP BY area_id, hour_of_day
