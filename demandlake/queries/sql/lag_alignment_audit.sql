WITH numbered AS (
    SELECT area_id, ts, row_number() OVER (PARTITION BY area_id ORDER BY ts) AS n FROM ${input}
),
reaches AS (
    SELECT later.area_id, lag_rows, date_diff('hour', earlier.ts, later.ts) AS reach
    FROM (SELECT *, unnest([24, 48, 168]) AS lag_rows FROM numbered) AS later
    LEFT JOIN numbered AS earlier
        ON earlier.area_id = later.area_id AND earlier.n = later.n - lag_rows
)
SELECT
    area_id, lag_rows,
    count(reach) AS lagged_rows,
    count(*) FILTER (reach > lag_rows) AS misaligned_rows,
    max(reach) AS longest_reach_hours
FROM reaches
GROUP BY area_id, lag_rows
