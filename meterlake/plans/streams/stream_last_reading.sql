SELECT meter_id, max(datetime) AS last_reading,
       last(consumption ORDER BY datetime, publish_time, message_id) AS last_consumption,
       max(publish_time) AS last_heard
FROM {{valid_messages}}
GROUP BY ALL
