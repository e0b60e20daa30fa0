SELECT
    file_id, area_id,
    if(ingested_at < '2026-06-09', 1, 2) AS load_no,
    status = 'ok' AS accepted,
    if(accepted, data_lines, 0) AS bronze_rows
FROM ${report_contract_audit} JOIN report_files USING (file_id, area_id)
