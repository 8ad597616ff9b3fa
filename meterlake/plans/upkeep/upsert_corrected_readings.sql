WITH incoming AS (
    SELECT * FROM {{parsed_lines}}
    WHERE valid
    QUALIFY row_number() OVER (PARTITION BY meter_id, datetime ORDER BY file_path DESC, line_no DESC) = 1
)
SELECT meter_id, datetime, CASE WHEN kept.consumption IS NULL THEN 'inserted' ELSE 'updated' END AS action,
       incoming.consumption, kept.consumption AS old_consumption
FROM incoming LEFT JOIN {{last_loaded}} AS kept USING (meter_id, datetime)
WHERE incoming.consumption IS DISTINCT FROM kept.consumption
