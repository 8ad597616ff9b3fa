WITH mornings AS (
    SELECT day::DATE AS report_day, timezone('Europe/Brussels', day + INTERVAL 8 HOUR) AS run
    FROM generate_series(TIMESTAMP '2017-04-01', TIMESTAMP '2017-06-01', INTERVAL 1 DAY) AS days(day)
), loads AS (
    SELECT meter_id, loaded_at, max(datetime) AS newest FROM readings GROUP BY ALL
), seen AS (
    SELECT report_day, run, meter_id, date_trunc('second', max(newest)) AS last_reading
    FROM mornings JOIN loads ON loaded_at <= run
    GROUP BY ALL
)
SELECT report_day, meter_id, last_reading, floor((epoch(run) - epoch(last_reading)) / 86400)::BIGINT AS age_days
FROM seen
WHERE epoch(last_reading) < epoch(run) - 7 * 86400
