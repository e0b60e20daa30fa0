SELECT * EXCLUDE (area_id)
FROM ${daily_demand(system_series)}
JOIN (
    SELECT ts::DATE AS date, min(area_count) AS fewest_areas, max(area_count) AS most_areas
    FROM ${system_series}
    GROUP BY ALL
) USING (date)
