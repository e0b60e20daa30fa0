SELECT area_id, ts, demand_mw FROM ${hourly_series}
UNION ALL
SELECT area_id, max(ts) + to_hours(unnest(generate_series(1, 24))), NULL
FROM ${hourly_series}
GROUP BY area_id
