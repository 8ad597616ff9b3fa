WITH entries AS {{register_entries}},
per_meter AS (
    SELECT record_number, meter_id,
           sum(consumption * times / CASE WHEN lower(unit) = 'wh' THEN 1000 ELSE 1 END)
               / count(DISTINCT timezone('UTC', datetime)::DATE) AS daily
    FROM readings JOIN entries USING (meter_id)
    WHERE sensor_type = 'electricity'
    GROUP BY ALL
), buildings AS (
    SELECT record_number, category, try_cast(regexp_extract(floor_surface, '^[+-]?\d+$') AS INTEGER) AS surface
    FROM entries
    QUALIFY row_number() OVER (PARTITION BY record_number ORDER BY line_no) = 1
)
SELECT record_number, category, surface AS floor_surface, sum(daily) AS daily_kwh, daily_kwh / surface AS intensity,
       rank() OVER (PARTITION BY category ORDER BY round(intensity, 9)) AS rank,
       count(*) OVER (PARTITION BY category) AS peers
FROM per_meter JOIN buildings USING (record_number)
WHERE category IS NOT NULL AND surface > 0
GROUP BY record_number, category, surface
