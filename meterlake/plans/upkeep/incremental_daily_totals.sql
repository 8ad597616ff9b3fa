SELECT meter_id, timezone('Europe/Brussels', datetime)::DATE AS day,
       count(*) AS reading_count, sum(consumption) AS total, max(consumption) AS peak
FROM {{last_loaded}}
GROUP BY ALL
