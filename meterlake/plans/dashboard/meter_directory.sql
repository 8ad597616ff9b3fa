SELECT DISTINCT record_name, meter_id, sensor_type FROM wide_readings
