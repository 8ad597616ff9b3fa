-- The loadable lines of the wide dataset, typed, and the first of each key.
WITH typed AS (
    SELECT line_no, datetime, consumption,
           [regexp_replace(field, '[ \t\n\v\f\r]+$', '') FOR field IN f] AS t,
           [try_cast(regexp_extract(field, '^[+-]?\d+$') AS INTEGER) FOR field IN f] AS n
    FROM {{dataset_rows}}
    WHERE dataset = 'large_wide'
)
SELECT datetime, consumption,
       t[3] AS meter_id, t[4] AS meter_name, t[5] AS sensor_type, t[6] AS unit, t[7] AS record_number,
       t[8] AS record_name, t[9] AS dwelling_type, t[10] AS construction_year, t[11] AS renovation_year,
       t[12] AS country, n[13] AS postal_code, n[14] AS floor_surface, n[15] AS household_size,
       t[16] AS heating_on, t[17] AS cooking_on, t[18] AS hot_water_on, n[19] AS energy_performance,
       n[20] AS energy_rating, t[21] AS category, t[22] AS energy_efficiency, t[23] AS auxiliary_heating_on,
       t[24] AS installations, t[25] AS street_address, t[26] AS email, t[27] AS business_name,
       t[28] AS full_name, n[29] AS multiplier, t[30] AS reading_type
FROM typed
WHERE list_count(list_select(n, [13, 14, 15, 19, 20, 29])) = 6
QUALIFY row_number() OVER (PARTITION BY datetime, t[3] ORDER BY line_no) = 1
