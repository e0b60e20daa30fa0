SELECT area_id, ts, predicted_mw
FROM operator_forecasts
WHERE predicted_mw IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY area_id, ts ORDER BY issued_at DESC, run_id DESC) = 1
