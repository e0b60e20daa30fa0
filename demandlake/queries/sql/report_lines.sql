-- Every line of every report with its unquoted fields, beside the file's header.
WITH texts AS (
    SELECT * EXCLUDE (body), regexp_split_to_array(coalesce(body, ''), '\r\n|\r|\n') AS lines
    FROM report_files
),
numbered AS (
    SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no
    FROM texts
),
fielded AS (
    SELECT
        *,
        [
            nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ] AS fields
    FROM numbered
)
SELECT
    *,
    min(line_no) FILTER (starts_with(line, 'Date,Hour,')) OVER file AS header_line_no,
    arg_min(fields, line_no) FILTER (starts_with(line, 'Date,Hour,')) OVER file AS header
FROM fielded
WINDOW file AS (PARTITION BY file_id)
