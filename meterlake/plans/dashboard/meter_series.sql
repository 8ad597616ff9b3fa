SELECT datetime, consumption
FROM wide_readings
WHERE meter_id = '7E57A11E-0C0D-4B1D-8F00-5EED0000A001' AND datetime >= TIMESTAMPTZ '2017-05-22 13:00:00+00'
