SELECT record_name, meter_id, sensor_type, max(datetime) AS last_reading FROM wide_readings GROUP BY ALL
