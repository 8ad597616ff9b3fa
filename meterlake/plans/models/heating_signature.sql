WITH used AS (
    SELECT meter_id, postal_code, timezone('Europe/Brussels', datetime)::DATE AS day, avg(consumption) AS y
    FROM readings JOIN {{register_entries}} USING (meter_id)
    WHERE sensor_type IN ('natural gas', 'heat')
    GROUP BY ALL
), cold AS (
    SELECT postal_code, timezone('Europe/Brussels', observed_at)::DATE AS day, greatest(16.5 - avg(celsius), 0) AS x
    FROM {{observations}}
    GROUP BY ALL
)
SELECT meter_id, count(*) AS day_count, regr_intercept(y, x) AS base, regr_slope(y, x) AS slope,
       CASE WHEN max(y) - min(y) >= 0.000001 THEN regr_r2(y, x) END AS r_squared
FROM used JOIN cold USING (postal_code, day)
GROUP BY meter_id
HAVING day_count >= 14 AND max(x) - min(x) >= 1
