WITH stale AS (
    SELECT meter_id AS stale_id FROM wide_readings
    GROUP BY ALL HAVING max(datetime) < TIMESTAMPTZ '2017-05-25 06:00:00+00'
)
SELECT account_id, email, count(*) AS meter_count, count(stale_id) AS stale_count,
       string_agg(stale_id, ',' ORDER BY stale_id) AS stale_meters
FROM (SELECT DISTINCT account_id, meter_id FROM {{account_pairs}})
JOIN accounts USING (account_id)
LEFT JOIN stale ON stale_id = meter_id
WHERE account_role = 'Client' AND confirmed_email
GROUP BY ALL
HAVING stale_count > 0
