SELECT datetime, consumption, meter_id,
       if(found = [], try_cast(postal_code AS INTEGER), NULL) AS postal_code,
       if(found = [], try_cast(floor_surface AS INTEGER), NULL) AS floor_surface,
       if(found = [], try_cast(household_size AS INTEGER), NULL) AS household_size,
       if(found = [], try_cast(energy_performance AS INTEGER), NULL) AS energy_performance,
       if(found = [], try_cast(energy_rating AS INTEGER), NULL) AS energy_rating,
       if(found = [], try_cast(multiplier AS INTEGER), NULL) AS multiplier,
       if(found = [], 'valid', 'rejected') AS status, nullif(array_to_string(found, ','), '') AS faults
FROM {{relational_faults}}
