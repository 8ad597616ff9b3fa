WITH messages AS {{valid_messages}},
sent AS (SELECT meter_id, datetime, list(DISTINCT consumption) AS streamed FROM messages GROUP BY ALL),
kept AS (SELECT meter_id, datetime, list(DISTINCT consumption) AS loaded FROM readings GROUP BY ALL),
periods AS (SELECT meter_id, min(publish_time) AS earliest, max(publish_time) AS latest FROM messages GROUP BY ALL)
SELECT meter_id,
       count(*) FILTER (list_has_any(streamed, loaded)) AS matched,
       count(*) FILTER (NOT list_has_any(streamed, loaded)) AS differing,
       count(*) FILTER (loaded IS NULL) AS stream_only,
       count(*) FILTER (streamed IS NULL AND datetime BETWEEN earliest AND latest) AS store_only
FROM (FROM sent FULL JOIN kept USING (meter_id, datetime)) JOIN periods USING (meter_id)
GROUP BY ALL
