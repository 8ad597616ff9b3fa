SELECT meter_id, datetime, consumption, wide.postal_code,
       CASE WHEN datetime <= seen.observed_at + INTERVAL 3 HOUR THEN seen.observed_at END AS observed_at,
       CASE WHEN datetime <= seen.observed_at + INTERVAL 3 HOUR THEN seen.celsius END AS celsius
FROM wide_readings AS wide
ASOF LEFT JOIN {{latest_observations}} AS seen ON wide.postal_code = seen.postal_code AND datetime >= seen.observed_at
