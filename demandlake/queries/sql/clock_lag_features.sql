-- With every missing hour present as a null, row offsets are clock offsets.
SELECT
    area_id, ts, demand_mw, lag_24h, lag_48h, lag_168h,
    rolling_mean_24h_safe, rolling_mean_168h_safe
FROM ${day_ahead_features(gapless_series)}
WHERE demand_mw IS NOT NULL
