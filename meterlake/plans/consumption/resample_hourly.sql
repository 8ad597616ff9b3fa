WITH measured AS (
    SELECT meter_id, floor(epoch(date_trunc('second', datetime)) / 3600)::BIGINT AS hour,
           sum(consumption) AS total, count(*) AS reading_count
    FROM {{first_loaded}}
    GROUP BY ALL
), holes AS (
    SELECT *, lead(hour) OVER meter - hour AS span, lead(total) OVER meter - total AS rise
    FROM measured
    WINDOW meter AS (PARTITION BY meter_id ORDER BY hour)
    QUALIFY span BETWEEN 2 AND 4
)
SELECT meter_id, to_timestamp(hour * 3600) AS hour_start, round(total, 6) AS consumption, reading_count, false AS filled
FROM measured
UNION ALL
SELECT meter_id, to_timestamp((hour + step) * 3600), round(total + rise * step / span, 6), 0, true
FROM (SELECT *, unnest(range(1, span)) AS step FROM holes)
