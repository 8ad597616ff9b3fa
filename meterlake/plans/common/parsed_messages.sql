-- Every message with its reading.
SELECT *, coalesce(len(f) = 3 AND datetime IS NOT NULL AND consumption IS NOT NULL, false) AS valid
FROM (SELECT *, string_split(rtrim(payload, ';'), ';') AS f FROM meter_messages), LATERAL {{reading_of_fields}}
