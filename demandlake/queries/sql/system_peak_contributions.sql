WITH hours AS (
    SELECT
        *,
        sum(demand_mw) OVER (PARTITION BY ts) AS system_demand_mw,
        max(demand_mw) OVER (PARTITION BY area_id) AS own_peak_mw
    FROM ${input}
)
SELECT
    ts, area_id,
    dense_rank() OVER (ORDER BY system_demand_mw DESC, ts)::INT AS position,
    system_demand_mw, demand_mw,
    100 * demand_mw / nullif(system_demand_mw, 0) AS share_percent,
    demand_mw / nullif(own_peak_mw, 0) AS own_peak_ratio
FROM hours
QUALIFY position <= 25
