SELECT record_name, sensor_type, unit,
       count(*) AS row_count, sum(consumption) AS total_consumption, max(datetime) AS last_reading
FROM wide_readings
WHERE contains(record_name, '''t ')
  AND datetime BETWEEN TIMESTAMPTZ '2017-05-22 13:00:00+00' AND TIMESTAMPTZ '2017-05-29 13:00:00+00'
GROUP BY ALL
