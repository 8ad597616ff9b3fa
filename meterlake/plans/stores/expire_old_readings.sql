SELECT 'hourly' AS tier, meter_id, timezone('UTC', date_trunc('hour', timezone('UTC', datetime))) AS datetime,
       sum(consumption) AS consumption, count(*) AS reading_count
FROM readings
WHERE readings.datetime < TIMESTAMPTZ '2017-05-01 00:00:00+00'
GROUP BY 1, 2, 3
UNION ALL
SELECT 'raw', meter_id, datetime, consumption, 1 FROM readings WHERE datetime >= TIMESTAMPTZ '2017-05-01 00:00:00+00'
