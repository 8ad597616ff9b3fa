-- One reading per meter and time: the latest loaded, then the largest.
SELECT * FROM readings
QUALIFY row_number() OVER (PARTITION BY meter_id, datetime ORDER BY loaded_at DESC, consumption DESC) = 1
