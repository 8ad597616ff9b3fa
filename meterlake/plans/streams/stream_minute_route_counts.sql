SELECT date_trunc('minute', publish_time) AS window_start, strftime(timezone('UTC', publish_time), '%Y%m%d') AS day,
       count(*) FILTER (valid AND known) AS enriched,
       count(*) FILTER (valid AND known IS NULL) AS unknown_meter,
       count(*) FILTER (NOT valid) AS malformed,
       count(*) FILTER (valid AND publish_time > datetime + INTERVAL 1 HOUR) AS late
FROM {{parsed_messages}} LEFT JOIN (SELECT DISTINCT meter_id, true AS known FROM meters) USING (meter_id)
GROUP BY ALL
