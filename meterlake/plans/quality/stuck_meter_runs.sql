SELECT meter_id, min(datetime) AS run_start, max(datetime) AS run_end, count(*) AS reading_count, consumption
FROM (SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY datetime)
                - row_number() OVER (PARTITION BY meter_id, consumption ORDER BY datetime) AS run
      FROM {{first_loaded}})
GROUP BY meter_id, consumption, run
HAVING consumption <> 0 AND reading_count >= 12 AND run_end >= run_start + INTERVAL 6 HOUR
