SELECT *
FROM ${day_ahead_features}
SEMI JOIN (
    FROM ${hourly_series}
    QUALIFY bool_or(ingested_at >= '2026-06-09')
        OVER (PARTITION BY area_id ORDER BY ts ROWS 191 PRECEDING)
) USING (area_id, ts)
