SELECT message_id, meter_id, datetime, consumption, max(consumption) OVER recent AS recent_peak
FROM (SELECT DISTINCT * FROM {{valid_messages}})
WINDOW recent AS (PARTITION BY meter_id ORDER BY publish_time, message_id ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER recent = 24 AND recent_peak > 0 AND consumption > 4 * recent_peak
