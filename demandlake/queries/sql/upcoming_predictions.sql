SELECT area_id, ts, predicted_mw
FROM ${hourly_predictions}
JOIN (SELECT area_id, max(ts) AS last_ts FROM ${input} GROUP BY area_id) USING (area_id)
WHERE date_diff('hour', last_ts, ts) BETWEEN 1 AND 24
