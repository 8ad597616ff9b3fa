-- The hourly elements that have a time and a temperature.
SELECT file_path, postal_code, place, to_timestamp((h ->> 'time')::BIGINT) AS observed_at,
       (((h ->> 'temperature')::DOUBLE - 32) * 5.0) / 9.0 AS celsius
FROM {{weather_hours}}
WHERE observed_at IS NOT NULL AND celsius IS NOT NULL
