SELECT
    ts, demand_mw, area_count, lag_24h, lag_48h, lag_168h,
    rolling_mean_24h_safe, rolling_mean_168h_safe
FROM ${day_ahead_features(system_series)}
JOIN (SELECT ts, area_count FROM ${system_series}) USING (ts)
