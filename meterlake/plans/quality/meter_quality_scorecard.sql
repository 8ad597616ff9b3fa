WITH times AS (
    SELECT meter_id, datetime, count(*) AS copies, count(DISTINCT consumption) AS versions,
           count(*) FILTER (consumption < 0) AS below_zero, min(loaded_at) AS first_load,
           CASE WHEN datetime >= TIMESTAMPTZ '2015-01-01 00:00:00+00' THEN timezone('UTC', datetime)::DATE END AS day
    FROM readings
    GROUP BY meter_id, datetime
)
SELECT meter_id, sum(copies)::BIGINT AS row_count, count(*) AS reading_count,
       count(*) FILTER (versions > 1) AS conflicts, sum(below_zero)::BIGINT AS negatives,
       count(*) FILTER (first_load > datetime + INTERVAL 48 HOUR) AS late_readings,
       count(*) FILTER (day IS NULL) AS clock_resets, count(DISTINCT day) AS active_days,
       active_days / (max(day) - min(day) + 1) AS coverage
FROM times
GROUP BY meter_id
