SELECT record_name, sensor_type, unit, street_address, sum(consumption) AS total_consumption
FROM readings JOIN {{register_entries}} USING (meter_id)
WHERE street_address ILIKE '%zwart%'
  AND datetime > TIMESTAMPTZ '2017-05-22 00:00:00+00' AND datetime < TIMESTAMPTZ '2017-05-29 00:00:00+00'
GROUP BY ALL
