SELECT area_id, ts, lag_24h, lag_48h, lag_168h, rolling_mean_24h_safe, rolling_mean_168h_safe
FROM ${future_features}
