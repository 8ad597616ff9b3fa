SELECT meter_id, datetime, consumption, message_id, publish_time
FROM {{valid_messages}}
QUALIFY row_number() OVER (PARTITION BY meter_id, datetime ORDER BY publish_time, message_id) = 1
