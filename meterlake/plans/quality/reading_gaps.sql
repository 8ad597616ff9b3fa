WITH steps AS (
    SELECT meter_id, second, lead(second) OVER (PARTITION BY meter_id ORDER BY second) - second AS step
    FROM (SELECT DISTINCT meter_id, epoch_us(datetime) // 1000000 AS second
          FROM readings WHERE datetime >= TIMESTAMPTZ '2015-01-01 00:00:00+00')
    QUALIFY step IS NOT NULL
), rhythm AS (
    SELECT meter_id, greatest(list_sort(list(step))[(count(*) + 1) // 2], 900) AS usual_step FROM steps GROUP BY ALL
)
SELECT meter_id, to_timestamp(second) AS gap_start, to_timestamp(second + step) AS gap_end, usual_step,
       step // usual_step - 1 AS missing_readings
FROM steps JOIN rhythm USING (meter_id)
WHERE step >= 2 * usual_step
