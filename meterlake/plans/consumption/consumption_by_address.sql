SELECT record_name, sensor_type, unit, street_address, sum(consumption) AS total_consumption
FROM wide_readings
WHERE street_address ILIKE '%zwart%'
  AND datetime > TIMESTAMPTZ '2015-01-01 00:00:00+00' AND datetime < TIMESTAMPTZ '2015-01-08 00:00:00+00'
GROUP BY ALL
