WITH numbers AS (
    SELECT
        *,
        [
            CASE
                WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                    AND isfinite(TRY_CAST(text AS DOUBLE))
                THEN TRY_CAST(text AS DOUBLE)
            END
            FOR text IN [hour_text, market_text, demand_text]
        ] AS number
    FROM ${input}
)
SELECT
    * EXCLUDE (number),
    CASE
        WHEN regexp_full_match(date_text, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
            AND NOT contains(date_text, '0000')
        THEN TRY_CAST(date_text AS DATE)
    END AS date,
    number[1] AS hour,
    number[2] AS market_demand_mw,
    number[3] AS demand_mw,
    CASE
        WHEN date IS NULL THEN 'bad_date'
        WHEN hour IS NULL THEN 'bad_hour'
        WHEN demand_mw IS NULL THEN 'bad_demand'
        WHEN trunc(hour) NOT BETWEEN 1 AND 24 THEN 'hour_out_of_range'
    END AS reason,
    CASE WHEN reason IS NULL THEN date + to_hours(trunc(hour)::INT - 1) END AS ts
FROM numbers
