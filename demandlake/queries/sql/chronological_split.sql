SELECT area_id, ts, demand_mw, split
FROM ${split_hours}
WHERE usable
QUALIFY count(DISTINCT split) OVER (PARTITION BY area_id) = 3
