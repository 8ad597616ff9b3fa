-- Every hourly element of every valid weather document, beside the first daily element.
SELECT file_path, postal_code, d, unnest(hours) AS h, generate_subscripts(hours, 1) AS place
FROM (SELECT file_path, postal_code, doc -> '$.hourly.data[*]' AS hours, doc -> '$.daily.data[0]' AS d
      FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM weather_files))
