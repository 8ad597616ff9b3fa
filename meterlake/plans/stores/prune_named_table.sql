WITH spellings AS (
    SELECT DISTINCT place, meter_id,
           translate(trim(meter_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS compared
    FROM (SELECT 'stored' AS place, meter_id FROM readings
          UNION ALL SELECT 'known', meter_id FROM meters
          UNION ALL SELECT 'known', meter_id FROM wide_readings
          UNION ALL SELECT 'listed', split_part(line, ';', 1) FROM meter_lines)
),
departed AS (
    SELECT compared FROM spellings WHERE place = 'known' AND compared <> ''
    EXCEPT SELECT compared FROM spellings WHERE place = 'listed'
),
stored AS {{first_loaded}}
SELECT if(datetime < TIMESTAMPTZ '2017-05-01 00:00:00+00', 'hourly', 'raw') AS tier, meter_id,
       count(*) AS reading_count, sum(consumption) AS total_consumption
FROM stored ANTI JOIN (FROM spellings SEMI JOIN departed USING (compared)) USING (meter_id)
GROUP BY ALL
