SELECT area_id, ts, demand_mw, predicted_mw AS predicted_demand_mw
FROM ${scored_hours}
QUALIFY ts >= max(ts) OVER (PARTITION BY area_id) - INTERVAL 14 DAY
