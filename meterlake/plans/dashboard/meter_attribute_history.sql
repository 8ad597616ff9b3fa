WITH states AS (
    SELECT meter_id, datetime, record_name, category, email, full_name
    FROM wide_readings
    QUALIFY row_number() OVER (PARTITION BY meter_id, datetime ORDER BY record_name NULLS FIRST,
                               category NULLS FIRST, email NULLS FIRST, full_name NULLS FIRST) = 1
), starts AS (
    SELECT * FROM states
    QUALIFY [record_name, category, email, full_name] IS DISTINCT FROM
            lag([record_name, category, email, full_name]) OVER (PARTITION BY meter_id ORDER BY datetime)
)
SELECT meter_id, (row_number() OVER meter)::INTEGER AS version, record_name, category, email, full_name,
       datetime AS valid_from, lead(datetime) OVER meter AS valid_to
FROM starts
WINDOW meter AS (PARTITION BY meter_id ORDER BY datetime)
