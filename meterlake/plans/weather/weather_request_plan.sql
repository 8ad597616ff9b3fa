SELECT postal_code, midnight::DATE AS day, epoch(timezone('Europe/Brussels', midnight))::BIGINT AS epoch,
       'https://weather.example.com/history/' || concat_ws(',', latitude, longitude, epoch) AS url
FROM (SELECT *, unnest(range(TIMESTAMP '2017-04-20', TIMESTAMP '2017-06-01', INTERVAL 1 DAY)) AS midnight
      FROM weather_places)
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
