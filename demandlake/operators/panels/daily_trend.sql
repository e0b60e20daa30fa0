-- Every reported day of every area.
SELECT
    area_id,
    date,
    round(average_demand_mw + sign(average_demand_mw) * 1e-9) AS average_demand_mw,
    round(peak_demand_mw + sign(peak_demand_mw) * 1e-9) AS peak_demand_mw,
    round(load_factor + sign(load_factor) * 1e-9, 3) AS load_factor
FROM {source}
ORDER BY area_id, date
