WITH copied AS (
    SELECT meter_id, datetime, list_value(*COLUMNS(* EXCLUDE (datetime, consumption))) AS was FROM wide_readings
), entries AS (
    SELECT meter_id, list_value(*COLUMNS(* EXCLUDE (line_no, times))) AS becomes FROM {{register_entries}}
), compared AS (
    SELECT meter_id, datetime, becomes IS NOT NULL AS registered,
           registered AND [coalesce(text, '') FOR text IN was] <> [coalesce(text, '') FOR text IN becomes] AS changed
    FROM copied LEFT JOIN entries USING (meter_id)
)
SELECT meter_id, registered, count(*) AS row_count, count(*) FILTER (changed) AS changed_rows,
       max(datetime) FILTER (changed) AS last_changed
FROM compared
GROUP BY ALL
