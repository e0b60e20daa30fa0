SELECT
    area_id, ts,
    count(*) AS versions,
    min(demand_mw) AS lowest_mw,
    max(demand_mw) AS highest_mw,
    arg_min(demand_mw, by_source) AS by_source_mw,
    arg_min(demand_mw, by_ingest) AS by_ingest_mw,
    by_source_mw <> by_ingest_mw AS rules_differ
FROM ${ranked_lines(loaded_lines)}
GROUP BY area_id, ts
HAVING lowest_mw < highest_mw
