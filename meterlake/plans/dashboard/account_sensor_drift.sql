WITH owners AS (SELECT * FROM accounts WHERE business <> ''),
listed AS (SELECT * FROM {{account_pairs}} SEMI JOIN owners USING (account_id)),
expected AS (
    SELECT account_id, meter_id, sensor_type
    FROM owners JOIN (SELECT DISTINCT record_name, meter_id, sensor_type FROM wide_readings) ON record_name = business
)
SELECT *, 'missing' AS drift FROM (FROM expected EXCEPT FROM listed)
UNION ALL
SELECT *, 'obsolete' FROM (FROM listed EXCEPT FROM expected)
