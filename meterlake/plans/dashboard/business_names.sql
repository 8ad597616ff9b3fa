SELECT DISTINCT record_name FROM wide_readings
