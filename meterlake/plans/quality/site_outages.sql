WITH heard AS (
    SELECT record_number, meter_id, datetime
    FROM readings JOIN {{register_entries}} USING (meter_id)
    WHERE record_number IS NOT NULL AND datetime >= TIMESTAMPTZ '2015-01-01 00:00:00+00'
), outages AS (
    SELECT record_number, datetime AS outage_start,
           lead(datetime) OVER (PARTITION BY record_number ORDER BY datetime) AS outage_end
    FROM heard
    QUALIFY outage_end > outage_start + INTERVAL 24 HOUR
), spans AS (
    SELECT record_number, meter_id, min(datetime) AS earliest, max(datetime) AS latest FROM heard GROUP BY ALL
)
SELECT outages.*, count(*) FILTER (earliest <= outage_start AND latest >= outage_end) AS meters_affected
FROM outages JOIN spans USING (record_number)
GROUP BY ALL
