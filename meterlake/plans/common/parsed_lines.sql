-- Every delivered line with its fields and its reading.
SELECT *, coalesce(len(f) = 3 AND datetime IS NOT NULL AND consumption IS NOT NULL
                   AND meter_id NOT IN ('MeterId', 'consumption'), false) AS valid
FROM (SELECT *, string_split(rtrim(line, ','), ',') AS f FROM reading_lines), LATERAL {{reading_of_fields}}
