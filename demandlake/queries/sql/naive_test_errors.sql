SELECT *, demand_mw - baseline_demand_mw AS error
FROM ${split_hours} SEMI JOIN ${chronological_split} USING (area_id, ts)
WHERE split = 'test'
