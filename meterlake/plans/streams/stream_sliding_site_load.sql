SELECT record_number, window_start, sum(amount) AS kwh, count(*) AS message_count
FROM (SELECT record_number, consumption * times / CASE WHEN lower(unit) = 'wh' THEN 1000 ELSE 1 END AS amount,
             to_timestamp((floor(epoch(date_trunc('second', datetime)) / 900)
                           - unnest([0, 1, 2, 3])) * 900) AS window_start
      FROM (SELECT DISTINCT * FROM {{valid_messages}}) JOIN {{register_entries}} USING (meter_id)
      WHERE sensor_type = 'electricity' AND record_number IS NOT NULL)
GROUP BY ALL
