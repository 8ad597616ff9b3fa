SELECT datetime, consumption, meter_id, sensor_type, unit, record_name, street_address, multiplier
FROM readings JOIN {{register_entries}} USING (meter_id)
