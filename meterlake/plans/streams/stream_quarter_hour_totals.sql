SELECT meter_id, to_timestamp(floor(epoch(date_trunc('second', datetime)) / 900) * 900) AS window_start,
       count(*) AS message_count, sum(consumption) AS total, max(consumption) AS peak
FROM (SELECT DISTINCT * FROM {{valid_messages}})
GROUP BY ALL
