SELECT
    area_id,
    ts + INTERVAL 1 HOUR AS gap_start,
    lead(ts) OVER by_time - INTERVAL 1 HOUR AS gap_end,
    date_diff('hour', ts, lead(ts) OVER by_time) - 1 AS hours_missing,
    demand_mw AS demand_before_mw,
    lead(demand_mw) OVER by_time AS demand_after_mw
FROM ${input}
WINDOW by_time AS (PARTITION BY area_id ORDER BY ts)
QUALIFY hours_missing > 0
