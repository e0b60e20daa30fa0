SELECT * FROM ${scored_hours} WHERE split = 'test' AND baseline_demand_mw IS NOT NULL
