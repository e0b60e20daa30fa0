SELECT
    area_id,
    ts::DATE AS date,
    avg(demand_mw) AS average_demand_mw,
    max(demand_mw) AS peak_demand_mw,
    min(demand_mw) AS minimum_demand_mw,
    sum(demand_mw) / 1000 AS total_energy_gwh,
    first(hour(ts) ORDER BY demand_mw DESC, ts)::INT AS hour_of_day,
    avg(demand_mw) / nullif(max(demand_mw), 0) AS load_factor
FROM ${input}
GROUP BY area_id, ts::DATE
