SELECT timezone('UTC', datetime)::DATE AS day, count(*) AS row_count, count(DISTINCT meter_id) AS meter_count,
       min(datetime) AS first_reading, max(datetime) AS last_reading, sum(consumption) AS total_consumption
FROM wide_readings
GROUP BY ALL
