SELECT meter_id, datetime, consumption
FROM wide_readings
WHERE meter_id = (SELECT meter_id FROM wide_readings GROUP BY meter_id ORDER BY max(datetime), meter_id LIMIT 1)
