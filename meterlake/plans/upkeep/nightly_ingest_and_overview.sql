WITH stored AS (
    SELECT record_name, sensor_type, meter_id, datetime FROM wide_readings
    UNION ALL
    SELECT record_name, sensor_type, meter_id, datetime
    FROM {{selected_readings}} JOIN {{file_entries}} USING (meter_id)
)
SELECT record_name, sensor_type, meter_id, count(*) AS row_count, date_trunc('second', max(datetime)) AS last_reading,
       floor((epoch(TIMESTAMPTZ '2017-06-03 06:00:00+00') - epoch(last_reading)) / 86400)::BIGINT AS age_days,
       age_days >= 7 AS flagged
FROM stored
GROUP BY record_name, sensor_type, meter_id
