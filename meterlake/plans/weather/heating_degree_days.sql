SELECT postal_code, timezone('Europe/Brussels', observed_at)::DATE AS day, count(*)::INTEGER AS observations,
       round(min(celsius), 6) AS min_celsius, round(max(celsius), 6) AS max_celsius,
       round(avg(celsius), 6) AS mean_celsius, round(greatest(16.5 - avg(celsius), 0), 6) AS degree_days
FROM {{latest_observations}}
GROUP BY ALL
