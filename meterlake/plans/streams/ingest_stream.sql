WITH messages AS {{parsed_messages}},
entries AS (
    SELECT * REPLACE (
        coalesce(try_cast(regexp_extract(postal_code, '^[+-]?\d+$') AS INTEGER), -1)::TEXT AS postal_code,
        coalesce(try_cast(regexp_extract(floor_surface, '^[+-]?\d+$') AS INTEGER), -1)::TEXT AS floor_surface,
        coalesce(try_cast(regexp_extract(household_size, '^[+-]?\d+$') AS INTEGER), -1)::TEXT AS household_size,
        coalesce(try_cast(regexp_extract(energy_performance, '^[+-]?\d+$') AS INTEGER), -1)::TEXT AS energy_performance,
        coalesce(try_cast(regexp_extract(energy_rating, '^[+-]?\d+$') AS INTEGER), -1)::TEXT AS energy_rating,
        coalesce(try_cast(regexp_extract(multiplier, '^[+-]?\d+$') AS INTEGER), -1)::TEXT AS multiplier)
    FROM {{file_entries}}
)
SELECT 'enriched' AS route, strftime(timezone('UTC', publish_time), '%Y%m%d') AS day, datetime, consumption, entries.*
FROM messages JOIN entries USING (meter_id) WHERE valid
UNION ALL BY NAME
SELECT 'unknown_meter' AS route, datetime, consumption, meter_id
FROM messages ANTI JOIN entries USING (meter_id) WHERE valid
UNION ALL BY NAME
SELECT 'malformed' AS route, coalesce(payload, '') AS data FROM messages WHERE NOT valid
