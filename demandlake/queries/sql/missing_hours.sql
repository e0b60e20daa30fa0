SELECT area_id, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts
FROM ${input}
GROUP BY area_id
EXCEPT
SELECT area_id, ts FROM ${input}
