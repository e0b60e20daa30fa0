SELECT *, demand_mw - predicted_mw AS error
FROM ${split_hours} JOIN ${hourly_predictions} USING (area_id, ts)
