SELECT * EXCLUDE (demand_mw)
FROM ${day_ahead_features(extended_series)}
WHERE demand_mw IS NULL
