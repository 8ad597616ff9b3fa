SELECT meter_id, publish_time AS last_heard, publish_time + INTERVAL 168 HOUR AS raised_at,
       lead(publish_time) OVER (PARTITION BY meter_id ORDER BY publish_time) AS cleared_at
FROM (SELECT DISTINCT meter_id, publish_time FROM {{valid_messages}})
QUALIFY raised_at < coalesce(cleared_at, (SELECT max(publish_time) FROM meter_messages))
