WITH editions AS (
    SELECT false AS replaced, meter_id, meter_name, record_name FROM {{register_entries}}
    UNION ALL
    SELECT true, meter_id, meter_name, record_name FROM {{file_entries}}
), messages AS (
    SELECT message_id, CASE WHEN valid THEN meter_id END AS meter_id,
           publish_time >= TIMESTAMPTZ '2017-05-26 00:00:00+00' AS replaced
    FROM {{parsed_messages}}
)
SELECT message_id,
       CASE WHEN messages.meter_id IS NULL THEN 'malformed'
            WHEN editions.meter_id IS NULL THEN 'unknown_meter' ELSE 'enriched' END AS route,
       messages.meter_id, nullif(meter_name, '') AS meter_name, nullif(record_name, '') AS record_name
FROM messages LEFT JOIN editions USING (replaced, meter_id)
