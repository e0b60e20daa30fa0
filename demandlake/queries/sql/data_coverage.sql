SELECT
    area_id,
    max(ts) AS data_cutoff,
    date_diff('hour', max(ts), max(max(ts)) OVER ()) AS hours_behind,
    strftime(min(ts), '%b %Y') AS coverage_from,
    strftime(max(ts), '%b %d, %Y') AS coverage_to,
    strftime(max(ts), '%B %d, %Y') AS current_through
FROM ${input}
GROUP BY area_id
