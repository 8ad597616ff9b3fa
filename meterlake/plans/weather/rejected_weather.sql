WITH hours AS (
    SELECT file_path, place,
           list_count(h ->> ['time', 'temperature', 'dewPoint', 'summary', 'apparentTemperature', 'humidity',
                             'icon']) = 7 AS whole_hour,
           list_count(d ->> ['temperatureMax', 'apparentTemperatureMinTime', 'temperatureMin', 'summary',
                             'dewPoint', 'apparentTemperatureMax', 'temperatureMaxTime', 'windBearing',
                             'moonPhase', 'sunsetTime', 'apparentTemperatureMin', 'icon',
                             'apparentTemperatureMaxTime', 'humidity', 'time', 'sunriseTime',
                             'temperatureMinTime']) = 17 AS whole_day
    FROM {{weather_hours}}
)
SELECT file_path, (place - 1)::INTEGER AS hour_index, 'incomplete_hour' AS reason
FROM hours WHERE whole_day AND NOT whole_hour
UNION ALL
SELECT DISTINCT file_path, NULL, 'incomplete_day' FROM hours WHERE whole_day IS NOT TRUE
UNION ALL
SELECT file_path, NULL, CASE WHEN json_valid(body) THEN 'no_hours' ELSE 'unreadable' END
FROM weather_files ANTI JOIN hours USING (file_path)
