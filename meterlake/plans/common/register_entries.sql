-- Each meter's first row in the register, with its multiplier as a number.
SELECT *, coalesce(try_cast(regexp_extract(multiplier, '^[+-]?\d+$') AS INTEGER), 1) AS times
FROM meters
WHERE meter_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY meter_id ORDER BY line_no) = 1
