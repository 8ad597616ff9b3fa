WITH earlier AS (
    SELECT nullif(COLUMNS(* EXCLUDE (line_no, times)), '') FROM {{register_entries}} WHERE meter_id <> ''
), later AS (
    SELECT nullif(COLUMNS(*), '') FROM {{file_entries}} WHERE meter_id <> ''
), compared AS (
    SELECT meter_id, was, becomes,
           ['meter_name', 'sensor_type', 'unit', 'record_number', 'record_name', 'dwelling_type',
            'construction_year', 'renovation_year', 'country', 'postal_code', 'floor_surface',
            'household_size', 'heating_on', 'cooking_on', 'hot_water_on', 'energy_performance',
            'energy_rating', 'category', 'energy_efficiency', 'auxiliary_heating_on', 'installations',
            'street_address', 'email', 'business_name', 'full_name', 'multiplier', 'reading_type'] AS names,
           [names[place] FOR place IN range(1, 28) IF was[place] IS DISTINCT FROM becomes[place]] AS changed,
           CASE WHEN was IS NULL THEN 'inserted' WHEN becomes IS NULL THEN 'retired'
                WHEN len(changed) > 0 THEN 'updated' ELSE 'unchanged' END AS action
    FROM (SELECT meter_id, list_value(*COLUMNS(* EXCLUDE (meter_id))) AS was FROM earlier)
    FULL JOIN (SELECT meter_id, list_value(*COLUMNS(* EXCLUDE (meter_id))) AS becomes FROM later) USING (meter_id)
)
SELECT merged.*, action, CASE WHEN action = 'updated' THEN array_to_string(changed, ',') END AS changed_fields
FROM (FROM later UNION ALL FROM earlier ANTI JOIN later USING (meter_id)) AS merged
JOIN compared USING (meter_id)
