SELECT record_name, count(*) AS sensor_count,
       string_agg(meter_id || ';' || sensor_type || '|', '' ORDER BY meter_id, sensor_type) AS sensors
FROM (SELECT DISTINCT record_name, meter_id, sensor_type FROM wide_readings)
GROUP BY ALL
