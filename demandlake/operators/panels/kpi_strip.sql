-- Four figures per area over the dates from 90 days before the as-of date onward.
-- A null as-of date stands for the newest date of any area. An area without such days gets nulls.
WITH figures AS (
    SELECT
        area_id,
        avg(average_demand_mw) AS mean,
        max(peak_demand_mw) AS peak,
        avg(load_factor) AS factor,
        sum(total_energy_gwh) AS energy
    FROM {source}
    WHERE date >= date_sub(coalesce(CAST(:as_of AS DATE), (SELECT max(date) FROM {source})), 90)
    GROUP BY area_id
)
SELECT
    area_id,
    round(mean + sign(mean) * 1e-9) AS avg_demand_mw,
    round(peak + sign(peak) * 1e-9) AS peak_demand_mw,
    round(factor + sign(factor) * 1e-9, 3) AS avg_load_factor,
    round(energy + sign(energy) * 1e-9) AS energy_served_gwh
FROM (SELECT DISTINCT area_id FROM {source}) AS areas
LEFT JOIN figures USING (area_id)
