SELECT meter_id, max(datetime) AS last_reading FROM readings GROUP BY ALL
