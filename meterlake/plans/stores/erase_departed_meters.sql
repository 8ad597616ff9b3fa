WITH texts AS (
    SELECT 'narrow' AS store, [meter_id] AS pieces FROM readings
    UNION ALL SELECT 'wide', [meter_id] FROM wide_readings
    UNION ALL SELECT 'messages', regexp_split_to_array(payload, '[;,]') FROM meter_messages
    UNION ALL SELECT 'register', [meter_id] FROM meters
    UNION ALL SELECT 'meter file', [split_part(line, ';', 1)] FROM meter_lines
),
named AS MATERIALIZED (
    SELECT DISTINCT store, row_id,
           translate(trim(piece, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS meter_id
    FROM (SELECT store, row_id, unnest(pieces) AS piece FROM (SELECT *, row_number() OVER () AS row_id FROM texts))
),
departed AS (
    SELECT meter_id FROM named WHERE store IN ('register', 'wide') AND meter_id <> ''
    EXCEPT SELECT meter_id FROM named WHERE store = 'meter file'
),
erased AS (FROM named SEMI JOIN departed USING (meter_id))
SELECT store, meter_id,
       (SELECT count(*) FROM erased WHERE store = pair.store AND meter_id = pair.meter_id) AS erased_rows,
       (SELECT count(*) FROM texts WHERE store = pair.store)
           - (SELECT count(DISTINCT row_id) FROM erased WHERE store = pair.store) AS store_rows_left
FROM (SELECT unnest(['narrow', 'wide', 'messages']) AS store, meter_id FROM departed) AS pair
