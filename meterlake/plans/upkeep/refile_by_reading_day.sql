SELECT strftime(timezone('UTC', datetime), '%Y%m%d') AS reading_day,
       strftime(timezone('UTC', publish_time), '%Y%m%d') AS publish_day,
       count(*) AS row_count, count(DISTINCT meter_id) AS meter_count, reading_day <> publish_day AS moved
FROM {{valid_messages}}
GROUP BY reading_day, publish_day
