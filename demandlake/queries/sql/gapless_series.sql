SELECT area_id, ts, demand_mw FROM ${hourly_series}
UNION ALL
SELECT area_id, ts, NULL FROM ${missing_hours}
