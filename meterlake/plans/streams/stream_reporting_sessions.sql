WITH marked AS (
    SELECT *, publish_time > lag(publish_time) OVER meter + INTERVAL 90 MINUTE AS opens
    FROM (SELECT DISTINCT * FROM {{valid_messages}})
    WINDOW meter AS (PARTITION BY meter_id ORDER BY publish_time, message_id)
)
SELECT meter_id, min(publish_time) AS session_start, max(publish_time) AS session_end, count(*) AS message_count
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY meter_id ORDER BY publish_time) AS number FROM marked)
GROUP BY meter_id, number
