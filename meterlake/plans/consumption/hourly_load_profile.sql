SELECT meter_id, CASE WHEN isodow(clock) >= 6 THEN 'weekend' ELSE 'weekday' END AS day_type,
       hour(clock)::INTEGER AS local_hour, count(*) AS row_count, count(DISTINCT clock::DATE) AS day_count,
       avg(consumption) AS mean_consumption,
       list_sort(list(consumption))[(9 * count(*) + 9) // 10] AS p90_consumption
FROM (SELECT *, timezone('Europe/Brussels', datetime) AS clock FROM readings)
GROUP BY ALL
