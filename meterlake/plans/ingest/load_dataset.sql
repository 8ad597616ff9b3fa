SELECT dataset, datetime, consumption, meter_id,
       f[4] AS meter_name, f[5] AS sensor_type, f[6] AS unit, f[7] AS record_number, f[8] AS record_name,
       f[9] AS dwelling_type, f[10] AS construction_year, f[11] AS renovation_year, f[12] AS country,
       f[13] AS postal_code, f[14] AS floor_surface, f[15] AS household_size, f[16] AS heating_on,
       f[17] AS cooking_on, f[18] AS hot_water_on, f[19] AS energy_performance, f[20] AS energy_rating,
       f[21] AS category, f[22] AS energy_efficiency, f[23] AS auxiliary_heating_on, f[24] AS installations,
       f[25] AS street_address, f[26] AS email, f[27] AS business_name, f[28] AS full_name,
       f[29] AS multiplier, f[30] AS reading_type
FROM {{dataset_rows}}
