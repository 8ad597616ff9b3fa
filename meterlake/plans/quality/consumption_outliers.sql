WITH slotted AS (
    SELECT meter_id, datetime, consumption, hour(clock) AS hour, isodow(clock) >= 6 AS weekend
    FROM (SELECT *, timezone('Europe/Brussels', datetime) AS clock FROM readings)
), slots AS (
    SELECT meter_id, hour, weekend, list(consumption) AS members, (count(*) + 1) // 2 AS middle,
           list_sort(members)[middle] AS typical
    FROM slotted
    GROUP BY meter_id, hour, weekend
    HAVING count(*) >= 10
), judged AS (
    SELECT meter_id, hour, weekend, typical, list_sort([abs(value - typical) FOR value IN members])[middle] AS spread
    FROM slots
)
SELECT meter_id, datetime, consumption, typical, spread
FROM slotted JOIN judged USING (meter_id, hour, weekend)
WHERE spread > 0 AND abs(consumption - typical) > 8 * spread
