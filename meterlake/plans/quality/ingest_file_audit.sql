SELECT file_path, regexp_full_match(file_path, 'RN-[^/]*/[^/]*/15min/[^/]*\.csv') AS selected,
       count(*) AS line_count, count(*) FILTER (NOT valid) AS rejected,
       count(*) FILTER (valid AND known IS NULL) AS unknown_meter, count(*) FILTER (valid AND known) AS enriched,
       min(datetime) FILTER (valid) AS first_reading, max(datetime) FILTER (valid) AS last_reading
FROM {{parsed_lines}} LEFT JOIN (SELECT meter_id, true AS known FROM {{file_entries}}) USING (meter_id)
GROUP BY ALL
