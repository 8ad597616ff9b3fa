-- One reading per meter and time: the earliest loaded, then the smallest.
SELECT * FROM readings
QUALIFY row_number() OVER (PARTITION BY meter_id, datetime ORDER BY loaded_at, consumption) = 1
