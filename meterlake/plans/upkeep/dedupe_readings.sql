SELECT meter_id, datetime, first(consumption ORDER BY loaded_at, consumption) AS consumption,
       min(loaded_at) AS loaded_at, count(*) AS copies, count(DISTINCT consumption) > 1 AS conflicting
FROM readings
GROUP BY meter_id, datetime
