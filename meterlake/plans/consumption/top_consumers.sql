WITH totals AS (
    SELECT date_trunc('week', timezone('Europe/Brussels', datetime))::DATE AS week, sensor_type, meter_id, record_name,
           round(sum(consumption * times / CASE WHEN lower(unit) IN ('wh', 'l') THEN 1000 ELSE 1 END), 6) AS total
    FROM readings JOIN {{register_entries}} USING (meter_id)
    WHERE sensor_type IS NOT NULL
    GROUP BY ALL
)
SELECT week, sensor_type, (row_number() OVER (league ORDER BY total DESC, meter_id))::INTEGER AS rank,
       meter_id, record_name, total,
       CASE WHEN round(sum(total) OVER league, 6) > 0 THEN total / sum(total) OVER league END AS share
FROM totals
WINDOW league AS (PARTITION BY week, sensor_type)
QUALIFY rank <= 10
