SELECT * FROM {{sensor_last_readings}} WHERE last_reading < TIMESTAMPTZ '2017-05-25 06:00:00+00'
