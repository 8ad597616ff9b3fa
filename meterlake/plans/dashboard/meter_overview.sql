SELECT *, floor((epoch(TIMESTAMPTZ '2017-06-01 06:00:00+00') - epoch(last_reading)) / 86400)::BIGINT AS age_days,
       age_days >= 7 AS flagged,
       '/analysis/' || replace(sensor_type, ' ', '') || '/' || meter_id AS link
FROM {{sensor_last_readings}}
