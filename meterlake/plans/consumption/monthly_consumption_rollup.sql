WITH amounts AS (
    SELECT strftime(timezone('Europe/Brussels', datetime), '%Y-%m') AS month, sensor_type,
           CASE lower(unit) WHEN 'wh' THEN 'kwh' WHEN 'l' THEN 'cbm' ELSE lower(unit) END AS standard_unit,
           coalesce(category, 'unknown') AS category, record_number, meter_id,
           consumption * times / CASE WHEN lower(unit) IN ('wh', 'l') THEN 1000 ELSE 1 END AS amount
    FROM {{first_loaded}} JOIN {{register_entries}} USING (meter_id)
    WHERE sensor_type IS NOT NULL AND unit IS NOT NULL AND record_number IS NOT NULL
)
SELECT CASE grouping(category, record_number) WHEN 0 THEN 'site' WHEN 1 THEN 'category' ELSE 'all' END AS level,
       month, sensor_type, standard_unit, category, record_number,
       sum(amount) AS total, count(DISTINCT meter_id) AS meter_count
FROM amounts
GROUP BY month, sensor_type, standard_unit, ROLLUP (category, record_number)
