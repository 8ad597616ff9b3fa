-- The complete hours of every usable weather document, with their 29 fields.
WITH flat AS (
    SELECT file_path,
           timezone('Europe/Brussels', to_timestamp((h ->> 'time')::BIGINT))::TEXT AS HourlyTimestamp,
           (((h ->> 'temperature')::DOUBLE - 32) * 5.0) / 9.0 AS HourlyTemperature,
           (h ->> 'dewPoint')::DOUBLE AS HourlyDewPoint,
           h ->> 'summary' AS HourlySummary,
           (((h ->> 'apparentTemperature')::DOUBLE - 32) * 5.0) / 9.0 AS HourlyApparentTemperature,
           coalesce((h ->> 'pressure')::DOUBLE, -1) AS HourlyPressure,
           coalesce((h ->> 'windSpeed')::DOUBLE, -1) AS HourlyWindSpeed,
           coalesce((h ->> 'windBearing')::INT, -1) AS HourlyWindBearing,
           (h ->> 'humidity')::DOUBLE AS HourlyHumidity,
           h ->> 'icon' AS HourlyIcon,
           (((d ->> 'temperatureMax')::DOUBLE - 32) * 5.0) / 9.0 AS DailyTemperatureMax,
           (d ->> 'apparentTemperatureMinTime')::BIGINT AS DailyApparentTemperatureMinTime,
           (((d ->> 'temperatureMin')::DOUBLE - 32) * 5.0) / 9.0 AS DailyTemperatureMin,
           d ->> 'summary' AS DailySummary,
           (d ->> 'dewPoint')::DOUBLE AS DailyDewPoint,
           (((d ->> 'apparentTemperatureMax')::DOUBLE - 32) * 5.0) / 9.0 AS DailyApparentTemperatureMax,
           (d ->> 'temperatureMaxTime')::BIGINT AS DailyTemperatureMaxTime,
           (d ->> 'windBearing')::INT AS DailyWindBearing,
           (d ->> 'moonPhase')::DOUBLE AS DailyMoonPhase,
           (d ->> 'sunsetTime')::BIGINT AS DailySunsetTime,
           coalesce((d ->> 'pressure')::DOUBLE, -1) AS DailyPressure,
           (((d ->> 'apparentTemperatureMin')::DOUBLE - 32) * 5.0) / 9.0 AS DailyApparentTemperatureMin,
           d ->> 'icon' AS DailyIcon,
           (d ->> 'apparentTemperatureMaxTime')::BIGINT AS DailyapparentTemperatureMaxTime,
           (d ->> 'humidity')::DOUBLE AS DailyHumidity,
           coalesce((d ->> 'windSpeed')::DOUBLE, -1) AS DailyWindSpeed,
           timezone('Europe/Brussels', to_timestamp((d ->> 'time')::BIGINT))::TEXT AS DailyDate,
           (d ->> 'sunriseTime')::BIGINT AS DailySunriseTime,
           (d ->> 'temperatureMinTime')::BIGINT AS DailyTemperatureMinTime
    FROM {{weather_hours}}
)
SELECT * FROM flat WHERE COLUMNS(*) IS NOT NULL
