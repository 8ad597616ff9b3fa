WITH split AS (
    SELECT line_no, coalesce(string_split(nullif(rtrim(line, ';'), ''), ';'), []) AS f FROM meter_lines
), judged AS (
    SELECT *, len(f) = 28 AND f[1] <> 'MeterId' AS is_meter,
           row_number() OVER (PARTITION BY f[1], len(f) ORDER BY line_no) AS copy,
           [field[1] FOR field IN [('postal_code', 11), ('floor_surface', 12), ('household_size', 13),
                                   ('energy_performance', 17), ('energy_rating', 18), ('multiplier', 27)]
            IF try_cast(regexp_extract(f[field[2]], '^[+-]?\d+$') AS INTEGER) IS NULL] AS bad
    FROM split
)
SELECT line_no, len(f)::INTEGER AS field_count,
       CASE WHEN f[1] = 'MeterId' THEN 'header' WHEN len(f) <> 28 THEN 'field_count'
            WHEN copy > 1 THEN 'repeated_id' ELSE 'entry' END AS status,
       CASE WHEN is_meter THEN f[1] END AS meter_id,
       CASE WHEN is_meter THEN coalesce(array_to_string(bad, ','), '') END AS bad_integers
FROM judged
