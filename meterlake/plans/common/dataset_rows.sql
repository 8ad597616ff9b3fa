-- The dataset lines of the right width that start with a reading.
SELECT *
FROM (SELECT *, string_split(rtrim(line, ','), ',') AS f FROM dataset_lines), LATERAL {{reading_of_fields}}
WHERE len(f) = CASE dataset WHEN 'large_narrow' THEN 3 WHEN 'large_wide' THEN 30 END
  AND datetime IS NOT NULL AND consumption IS NOT NULL
