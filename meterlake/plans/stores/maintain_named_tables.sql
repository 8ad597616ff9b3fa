WITH stored AS {{first_loaded}}
SELECT table_name, meter_id, count(*) AS row_count, sum(consumption) AS total_consumption, max(datetime) AS last_reading
FROM (SELECT 'keyed_readings' AS table_name, * FROM stored
      UNION ALL
      SELECT 'keyed_readings_copy', * FROM stored WHERE loaded_at < TIMESTAMPTZ '2017-05-25 00:00:00+00')
GROUP BY ALL
