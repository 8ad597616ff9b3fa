SELECT DISTINCT meter_id, bucket_start, datetime, consumption
FROM (SELECT *, to_timestamp(floor(epoch(date_trunc('second', datetime)) / 21600) * 21600) AS bucket_start
      FROM readings)
WINDOW bucket AS (PARTITION BY meter_id, bucket_start)
QUALIFY 1 IN (row_number() OVER (bucket ORDER BY datetime, consumption),
              row_number() OVER (bucket ORDER BY datetime DESC, consumption DESC),
              row_number() OVER (bucket ORDER BY consumption, datetime),
              row_number() OVER (bucket ORDER BY consumption DESC, datetime))
