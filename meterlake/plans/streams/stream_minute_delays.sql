SELECT date_trunc('minute', publish_time) AS window_start, strftime(timezone('UTC', publish_time), '%Y%m%d') AS day,
       count(*) AS message_count, avg(delay) AS mean_delay, max(delay) AS longest_delay, max(datetime) AS last_reading
FROM (SELECT *, (floor(epoch(publish_time)) - floor(epoch(datetime)))::BIGINT AS delay FROM {{valid_messages}})
GROUP BY ALL
