WITH amounts AS (
    SELECT record_number, date_trunc('hour', timezone('UTC', datetime)) AS hour,
           consumption * times / CASE WHEN lower(unit) = 'wh' THEN 1000 ELSE 1 END AS kwh
    FROM {{first_loaded}} JOIN {{register_entries}} USING (meter_id)
    WHERE sensor_type = 'electricity' AND record_number IS NOT NULL
    QUALIFY count(DISTINCT hour) OVER (PARTITION BY meter_id, hour::DATE) >= 20
)
SELECT record_number, strftime(hour, '%Y-%m') AS month,
       timezone('UTC', first(hour ORDER BY load DESC, hour)) AS peak_hour, max(load) AS peak_kwh, avg(load) AS mean_kwh
FROM (SELECT record_number, hour, round(sum(kwh), 6) AS load FROM amounts GROUP BY ALL)
GROUP BY ALL
