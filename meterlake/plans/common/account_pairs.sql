-- The distinct intact pairs in each account's packed sensor list.
SELECT DISTINCT account_id, pair[1] AS meter_id, pair[2] AS sensor_type
FROM (SELECT account_id, string_split(unnest(string_split(sensors, '|')), ';') AS pair FROM accounts)
WHERE len(pair) = 2 AND pair[1] <> '' AND pair[2] <> ''
