WITH days AS (
    SELECT meter_id, timezone('UTC', datetime)::DATE AS day, sum(consumption) AS total FROM readings GROUP BY ALL
)
SELECT this.meter_id, this.day, round(this.total, 6) AS day_total,
       round(sum(past.total) FILTER (this.day - past.day < 7), 6) AS week_total,
       (count(*) FILTER (this.day - past.day < 7))::INTEGER AS week_days,
       round(sum(past.total) FILTER (this.day - past.day >= 7), 6) AS prior_total,
       CASE WHEN prior_total > 0 THEN week_total / prior_total END AS ratio
FROM days this JOIN days past ON this.meter_id = past.meter_id AND this.day - past.day BETWEEN 0 AND 13
GROUP BY this.meter_id, this.day, this.total
