-- Every wide row with the list of what keeps it out of the relational table, as column:fault.
SELECT *, list_filter(
    [name || ':' || CASE
         WHEN texts[place] IS NULL THEN 'missing'
         WHEN name IN ('postal_code', 'floor_surface', 'household_size', 'energy_performance', 'energy_rating',
                       'multiplier')
         THEN if(try_cast(regexp_extract(texts[place], '^[+-]?\d+$') AS INTEGER) IS NULL, 'bad_type', NULL)
         WHEN length(texts[place]) > 45 THEN 'too_long' END
     FOR name, place IN names], lambda fault: fault IS NOT NULL) AS found
FROM (SELECT *, list_value(*COLUMNS(* EXCLUDE (datetime, consumption))) AS texts,
             [name FOR name IN json_keys(to_json(wide)) IF name NOT IN ('datetime', 'consumption')] AS names
      FROM wide_readings AS wide)
