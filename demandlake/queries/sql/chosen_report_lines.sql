SELECT *
FROM ${bronze_ingest}
WHERE regexp_extract(source_url, '_([0-9]{4})\.csv$', 1) IN ('2022', '2023', '2024', '2025', '')
