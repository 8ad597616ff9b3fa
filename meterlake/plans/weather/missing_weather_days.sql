WITH wanted AS (
    SELECT postal_code, unnest(range(DATE '2017-03-23', DATE '2017-06-01', INTERVAL 1 DAY))::DATE AS day
    FROM weather_places
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
), observed AS (
    SELECT postal_code, timezone('Europe/Brussels', observed_at)::DATE AS day, floor(epoch(observed_at) / 3600) AS hour
    FROM {{observations}}
)
SELECT postal_code, day, CASE WHEN day = DATE '2017-03-26' THEN 23 ELSE 24 END AS expected_hours,
       count(DISTINCT hour)::INTEGER AS observed_hours
FROM wanted LEFT JOIN observed USING (postal_code, day)
GROUP BY postal_code, day
HAVING observed_hours < expected_hours
