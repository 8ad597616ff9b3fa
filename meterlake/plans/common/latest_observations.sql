-- One observation per place and time.
SELECT * FROM {{observations}}
QUALIFY row_number() OVER (PARTITION BY postal_code, observed_at ORDER BY file_path DESC, place DESC) = 1
