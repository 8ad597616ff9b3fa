-- Each meter's first full line in the meter file.
SELECT f[1] AS meter_id, f[2] AS meter_name, f[3] AS sensor_type, f[4] AS unit, f[5] AS record_number,
       f[6] AS record_name, f[7] AS dwelling_type, f[8] AS construction_year, f[9] AS renovation_year,
       f[10] AS country, f[11] AS postal_code, f[12] AS floor_surface, f[13] AS household_size,
       f[14] AS heating_on, f[15] AS cooking_on, f[16] AS hot_water_on, f[17] AS energy_performance,
       f[18] AS energy_rating, f[19] AS category, f[20] AS energy_efficiency, f[21] AS auxiliary_heating_on,
       f[22] AS installations, f[23] AS street_address, f[24] AS email, f[25] AS business_name,
       f[26] AS full_name, f[27] AS multiplier, f[28] AS reading_type
FROM (SELECT line_no, string_split(rtrim(line, ';'), ';') AS f FROM meter_lines)
WHERE len(f) = 28 AND f[1] <> 'MeterId'
QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY line_no) = 1
