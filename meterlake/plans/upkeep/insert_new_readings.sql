SELECT meter_id, datetime, consumption, file_path, line_no
FROM {{parsed_lines}} ANTI JOIN readings USING (meter_id, datetime)
WHERE valid
QUALIFY row_number() OVER (PARTITION BY meter_id, datetime ORDER BY file_path, line_no) = 1
