SELECT message_id, datetime, consumption, parked.meter_id,
       CASE WHEN entry.meter_id IS NULL THEN 'still_unknown' ELSE 'recovered' END AS status,
       CASE WHEN status = 'recovered' THEN strftime(timezone('UTC', publish_time), '%Y%m%d') END AS day,
       record_name, sensor_type
FROM (FROM {{valid_messages}} ANTI JOIN meters USING (meter_id)) AS parked
LEFT JOIN {{file_entries}} AS entry ON entry.meter_id = parked.meter_id
