-- Every series row with its period, its weekly baseline and whether it is past the warm-up.
SELECT
    area_id, ts, demand_mw,
    row_number() OVER by_time > 191 AS usable,
    lag(demand_mw, 168) OVER by_time AS baseline_demand_mw,
    max(ts::DATE) OVER (PARTITION BY area_id) - ts::DATE AS age,
    CASE WHEN age <= 59 THEN 'test' WHEN age <= 119 THEN 'validation' ELSE 'train' END AS split
FROM ${input}
WINDOW by_time AS (PARTITION BY area_id ORDER BY ts)
