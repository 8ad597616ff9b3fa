-- The last reading, in whole seconds, per business and meter.
SELECT record_name, sensor_type, meter_id, date_trunc('second', max(datetime)) AS last_reading
FROM wide_readings
GROUP BY ALL
