WITH wet AS (
    SELECT meter_id, clock::DATE AS night, min(consumption) AS flow
    FROM (SELECT *, timezone('Europe/Brussels', datetime) AS clock FROM readings)
    WHERE hour(clock) BETWEEN 1 AND 4
    GROUP BY ALL
    HAVING flow > 0 AND count(DISTINCT datetime) >= 3
)
SELECT meter_id, min(night) AS first_night, max(night) AS last_night, count(*)::INTEGER AS nights,
       min(flow) AS least_flow, record_name, unit
FROM (SELECT *, night - (row_number() OVER (PARTITION BY meter_id ORDER BY night))::INTEGER AS streak FROM wet)
JOIN {{register_entries}} USING (meter_id)
WHERE sensor_type = 'drinking water'
GROUP BY meter_id, streak, record_name, unit
HAVING nights >= 3
