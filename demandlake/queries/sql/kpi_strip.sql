WITH daily AS ${daily_demand},
recent AS (
    SELECT
        area_id,
        avg(average_demand_mw) AS mean,
        max(peak_demand_mw) AS peak,
        avg(load_factor) AS factor,
        sum(total_energy_gwh) AS energy
    FROM daily
    WHERE date >= (SELECT max(date) FROM daily) - 90
    GROUP BY area_id
)
SELECT
    area_id,
    round(mean + sign(mean) * 1e-9) AS avg_demand_mw,
    round(peak + sign(peak) * 1e-9) AS peak_demand_mw,
    round(factor + sign(factor) * 1e-9, 3) AS avg_load_factor,
    round(energy + sign(energy) * 1e-9) AS energy_served_gwh
FROM (SELECT DISTINCT area_id FROM daily) LEFT JOIN recent USING (area_id)
